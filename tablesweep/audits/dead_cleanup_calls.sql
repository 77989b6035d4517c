-- Per script, the requested names that were neither in the snapshot nor ever created.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT script, name_key, count(*) AS n_requests, count(DISTINCT run_id) AS n_runs,
    max(requested_at) AS last_requested_at
FROM requests
WHERE script IS NOT NULL AND name_key IS NOT NULL
    AND name_key NOT IN (SELECT table_name FROM own_tables)
    AND name_key NOT IN (
        SELECT table_name FROM catalog_changes
        WHERE owner = 'RECOMMENDATION' AND change_type = 'CREATE')
GROUP BY ALL
