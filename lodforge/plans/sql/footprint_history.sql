-- validity intervals per distinct occurrence and the gap to the previous one
WITH occ AS (
    SELECT identificatie, voorkomenidentificatie,
           any_value(begingeldigheid) AS valid_from, any_value(eindgeldigheid) AS valid_to,
           bool_or(rings IS NOT NULL) AS has_geometry, any_value(status) AS status
    FROM footprints GROUP BY identificatie, voorkomenidentificatie
)
SELECT identificatie, voorkomenidentificatie, valid_from, valid_to,
       voorkomenidentificatie = max(voorkomenidentificatie) OVER (PARTITION BY identificatie) AS is_current,
       has_geometry, status,
       CAST(valid_from - lag(valid_to) OVER (PARTITION BY identificatie ORDER BY voorkomenidentificatie) AS INTEGER) AS gap_days
FROM occ
