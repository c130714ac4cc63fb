-- current buildings without a valid feature line at features/<id>.city.jsonl
WITH b AS ({current_buildings}), done AS (
    SELECT DISTINCT id FROM ({feature_lines}) WHERE file_name = 'features/' || id || '.city.jsonl'
)
SELECT identificatie FROM b WHERE identificatie NOT IN (SELECT id FROM done)
