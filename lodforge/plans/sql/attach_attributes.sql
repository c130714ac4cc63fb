-- building parts of the latest features with their parent building's id and year (inner join)
WITH v AS ({feature_lines}), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, run_id DESC, line DESC) AS rn FROM v
    ) WHERE rn = 1
), objs AS (
    SELECT id AS feature_id, unnest(json_keys(json_extract(line, '$.CityObjects'))) AS object_id, line FROM latest
), o AS (
    SELECT feature_id, object_id,
           json_extract(json_extract(line, '$.CityObjects'), '$."' || object_id || '"') AS obj FROM objs
), parts AS (
    SELECT feature_id, object_id, json_extract_string(obj, '$.parents[0]') AS parent_id,
           json_extract(obj, '$.attributes') AS attributes
    FROM o WHERE json_extract_string(obj, '$.type') = 'BuildingPart'
), buildings AS (
    SELECT feature_id, object_id AS parent_id, json_extract(obj, '$.attributes') AS attributes
    FROM o WHERE json_extract_string(obj, '$.type') = 'Building'
)
SELECT p.object_id, p.parent_id,
       json_extract_string(b.attributes, '$.identificatie') AS identificatie,
       TRY_CAST(json_extract_string(b.attributes, '$.oorspronkelijkbouwjaar') AS INTEGER) AS oorspronkelijkbouwjaar,
       CAST(p.attributes AS VARCHAR) AS part_attributes
FROM parts p JOIN buildings b ON b.feature_id = p.feature_id AND b.parent_id = p.parent_id
