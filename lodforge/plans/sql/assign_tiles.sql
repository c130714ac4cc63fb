-- processing tile of the envelope centre of each current building
WITH b AS ({current_buildings})
SELECT identificatie,
       CAST(floor(((min_x + max_x) / 2) / 1250) AS BIGINT) AS tile_x,
       CAST(floor(((min_y + max_y) / 2) / 1250) AS BIGINT) AS tile_y
FROM b
