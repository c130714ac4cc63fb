-- per (run, file): validity, id, object and vertex counts, and whether the run has a header
WITH rows AS (
    SELECT DISTINCT run_id, file_name, line FROM city_features WHERE file_name <> 'metadata.jsonl'
), h AS (
    SELECT DISTINCT run_id FROM city_features
    WHERE file_name = 'metadata.jsonl' AND json_valid(line)
      AND json_extract(line, '$.transform.scale') IS NOT NULL AND json_extract(line, '$.transform.translate') IS NOT NULL
), p AS (
    SELECT run_id, file_name, line,
           coalesce(json_valid(line) AND json_extract_string(line, '$.type') = 'CityJSONFeature'
                    AND json_extract_string(line, '$.id') IS NOT NULL, false) AS valid
    FROM rows
)
SELECT p.run_id, p.file_name, p.valid,
       CASE WHEN p.valid THEN json_extract_string(p.line, '$.id') END AS id,
       CASE WHEN p.valid THEN CAST(len(json_keys(json_extract(p.line, '$.CityObjects'))) AS INTEGER) END AS object_count,
       CASE WHEN p.valid THEN CAST(json_array_length(json_extract(p.line, '$.vertices')) AS INTEGER) END AS vertex_count,
       h.run_id IS NOT NULL AS has_header
FROM p LEFT JOIN h ON h.run_id = p.run_id
