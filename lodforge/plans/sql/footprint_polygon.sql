-- each Building's last surface of its last geometry as POLYGONZ text, rings spliced and closed
WITH v AS ({feature_lines}), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, run_id DESC, line DESC) AS rn FROM v
    ) WHERE rn = 1
), hdr AS (
    SELECT run_id, arg_max(CAST(json_extract(line, '$.transform.scale') AS DOUBLE[]), written_at) AS scale,
           arg_max(CAST(json_extract(line, '$.transform.translate') AS DOUBLE[]), written_at) AS translate
    FROM city_features
    WHERE file_name = 'metadata.jsonl' AND json_valid(line) AND json_extract(line, '$.transform.scale') IS NOT NULL
    GROUP BY run_id
), objs AS (
    SELECT l.run_id, unnest(json_keys(json_extract(l.line, '$.CityObjects'))) AS object_id, l.line FROM latest l
), b AS (
    SELECT o.object_id, h.scale, h.translate,
           CAST(json_extract(o.line, '$.vertices') AS BIGINT[][]) AS verts,
           json_extract(json_extract(o.line, '$.CityObjects'), '$."' || o.object_id || '"') AS obj
    FROM objs o JOIN hdr h ON h.run_id = o.run_id
), s AS (
    SELECT object_id, scale, translate, verts,
           flatten(CAST(json_extract(obj, '$.geometry[#-1].boundaries') AS BIGINT[][][])[-1]) AS idx
    FROM b WHERE json_extract_string(obj, '$.type') = 'Building'
), f AS (
    SELECT object_id, list_transform(list_append(idx, idx[1]), lambda i: [
        verts[i + 1][1] * scale[1] + translate[1], verts[i + 1][2] * scale[2] + translate[2],
        verts[i + 1][3] * scale[3] + translate[3]]) AS pts
    FROM s
)
SELECT DISTINCT object_id,
       'POLYGONZ((' || array_to_string(list_transform(pts, lambda p: array_to_string(list_transform(p, lambda c:
           regexp_replace(regexp_replace(CAST(CAST(c AS DECIMAL(24, 3)) AS VARCHAR), '0+$', ''), '[.]$', '')), ' ')), ',')
       || '))' AS wkt
FROM f
