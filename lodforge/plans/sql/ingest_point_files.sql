-- per file: all rows, no-data rows, repeats beyond the first, kept rows, listing and kept bounds
WITH g AS (
    SELECT source, file_name, x, y, z, intensity, return_number, number_of_returns, classification, gps_time,
           count(*) AS n
    FROM points GROUP BY ALL
), lists AS (
    SELECT source, string_split_regex(paths, '\s+') AS plist FROM point_sources
)
SELECT g.source, g.file_name,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN z = -9999 THEN n ELSE 0 END) AS BIGINT) AS nodata_rows,
       CAST(sum(CASE WHEN z <> -9999 THEN n - 1 ELSE 0 END) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE z <> -9999) AS BIGINT) AS kept_rows,
       coalesce(any_value(list_contains(ps.plist, g.file_name)), false) AS listed,
       min(x) FILTER (WHERE z <> -9999) AS min_x, max(x) FILTER (WHERE z <> -9999) AS max_x,
       min(y) FILTER (WHERE z <> -9999) AS min_y, max(y) FILTER (WHERE z <> -9999) AS max_y,
       min(z) FILTER (WHERE z <> -9999) AS min_z, max(z) FILTER (WHERE z <> -9999) AS max_z
FROM g LEFT JOIN lists ps ON ps.source = g.source
GROUP BY g.source, g.file_name
