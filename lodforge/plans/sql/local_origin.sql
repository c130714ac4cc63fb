-- smallest exterior x and y of the buildings of each tile
WITH b AS ({current_buildings})
SELECT CAST(floor(((min_x + max_x) / 2) / 1250) AS BIGINT) AS tile_x,
       CAST(floor(((min_y + max_y) / 2) / 1250) AS BIGINT) AS tile_y,
       min(min_x) AS offset_x, min(min_y) AS offset_y, CAST(0 AS DOUBLE) AS offset_z
FROM b GROUP BY 1, 2
