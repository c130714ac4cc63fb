-- current occurrence per building id with its cleaned exterior (no consecutive repeats, no closing vertex)
WITH cur AS (
    SELECT identificatie, arg_max(rings, voorkomenidentificatie) AS rings
    FROM footprints GROUP BY identificatie
), ext AS (
    SELECT identificatie, rings, rings[1] AS r FROM cur WHERE rings IS NOT NULL AND rings[1] IS NOT NULL
), dedup AS (
    SELECT identificatie, rings,
           list_filter(r, lambda v, i: i = 1 OR v.x != r[i - 1].x OR v.y != r[i - 1].y) AS d
    FROM ext
), clean AS (
    SELECT identificatie, rings,
           CASE WHEN len(d) > 1 AND d[len(d)].x = d[1].x AND d[len(d)].y = d[1].y THEN d[1:len(d) - 1] ELSE d END AS e
    FROM dedup
)
SELECT identificatie, rings, e,
       list_min(list_transform(e, lambda v: v.x)) AS min_x, list_max(list_transform(e, lambda v: v.x)) AS max_x,
       list_min(list_transform(e, lambda v: v.y)) AS min_y, list_max(list_transform(e, lambda v: v.y)) AS max_y
FROM clean WHERE len(e) >= 3
