-- every listed file of every survey with its kept, distinct points and acquisition year
WITH paths AS (
    SELECT DISTINCT source, unnest(string_split_regex(paths, '\s+')) AS path FROM point_sources
), kept AS (
    SELECT DISTINCT * FROM points WHERE z <> -9999
), st AS (
    SELECT source, file_name AS path, count(*) AS point_count, min(x) AS min_x, max(x) AS max_x,
           min(y) AS min_y, max(y) AS max_y, min(z) AS min_z, max(z) AS max_z, max(gps_time) AS last_gps
    FROM kept GROUP BY 1, 2
)
SELECT p.source, p.path, CAST(coalesce(st.point_count, 0) AS BIGINT) AS point_count,
       st.min_x, st.max_x, st.min_y, st.max_y, st.min_z, st.max_z,
       CAST(coalesce(ps.year, year(make_timestamp(CAST(floor((st.last_gps + 1e9 + 315964800) / 86400) AS BIGINT) * 86400000000))) AS INTEGER) AS year
FROM paths p LEFT JOIN st ON st.source = p.source AND st.path = p.path
LEFT JOIN point_sources ps ON ps.source = p.source
WHERE length(p.path) > 0
