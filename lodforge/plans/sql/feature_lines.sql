-- feature lines (not headers) that parse as JSON of type CityJSONFeature with an id
SELECT DISTINCT run_id, file_name, written_at, line, json_extract_string(line, '$.id') AS id
FROM city_features
WHERE file_name <> 'metadata.jsonl' AND json_valid(line)
  AND json_extract_string(line, '$.type') = 'CityJSONFeature' AND json_extract_string(line, '$.id') IS NOT NULL
