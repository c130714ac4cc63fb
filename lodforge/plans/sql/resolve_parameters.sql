-- general parameters overridden by the survey kind's section, per survey
WITH p AS (SELECT DISTINCT section, name, trim(value) AS value FROM run_params),
kinds AS (SELECT source, CASE WHEN source = 'DIM' THEN 'dim' ELSE 'lidar' END AS kind FROM point_sources),
g AS (SELECT name, value FROM p WHERE section = 'general'),
k AS (SELECT section AS kind, name, value FROM p WHERE section IN ('dim', 'lidar')),
n AS (SELECT name, kind FROM g CROSS JOIN (VALUES ('dim'), ('lidar')) t(kind) UNION SELECT name, kind FROM k)
SELECT s.source, s.kind, n.name, coalesce(k.value, g.value) AS value, k.value IS NOT NULL AS overridden
FROM kinds s JOIN n ON n.kind = s.kind
LEFT JOIN g ON g.name = n.name
LEFT JOIN k ON k.kind = n.kind AND k.name = n.name
