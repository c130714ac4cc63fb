-- Building objects of the latest feature per id, with a string id and an integer year
WITH v AS ({feature_lines}), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, run_id DESC, line DESC) AS rn FROM v
    ) WHERE rn = 1
), objs AS (
    SELECT unnest(json_keys(json_extract(line, '$.CityObjects'))) AS object_id, line FROM latest
), o AS (
    SELECT object_id, json_extract(json_extract(line, '$.CityObjects'), '$."' || object_id || '"') AS obj FROM objs
)
SELECT object_id, json_extract_string(obj, '$.type') AS type,
       json_extract_string(obj, '$.attributes.identificatie') AS identificatie,
       TRY_CAST(json_extract_string(obj, '$.attributes.oorspronkelijkbouwjaar') AS INTEGER) AS oorspronkelijkbouwjaar
FROM o WHERE json_extract_string(obj, '$.type') = 'Building'
