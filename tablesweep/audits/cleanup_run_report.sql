-- Each run's distinct requests, split into blank, matched and missed.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT run_id, count(*) AS n_requests, count(*) - count(name_key) AS n_blank,
    count(table_id) AS n_matched, count(name_key) - count(table_id) AS n_missed,
    count(DISTINCT table_id) AS n_tables,
    min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM requests LEFT JOIN own_tables ON table_name = name_key
WHERE run_id IS NOT NULL
GROUP BY run_id
