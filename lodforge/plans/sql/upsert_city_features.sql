-- one row per feature id: the valid line with the greatest written_at, and the runs that wrote it
WITH v AS ({feature_lines}), r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, run_id DESC, line DESC) AS rn,
           count(DISTINCT run_id) OVER (PARTITION BY id) AS versions
    FROM v
)
SELECT id, run_id, written_at, CAST(versions AS INTEGER) AS versions, line FROM r WHERE rn = 1
