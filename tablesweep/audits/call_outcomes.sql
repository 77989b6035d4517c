-- Whether each request found its table present.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
), table_events AS (
    SELECT 'RECOMMENDATION' AS owner, name_key AS table_name, requested_at AS event_at,
        0 AS log_no, request_id AS event_id, 'request' AS kind, run_id
    FROM requests
    WHERE name_key IS NOT NULL
    UNION
    SELECT owner, table_name, changed_at, 1, change_id, lower(change_type), run_id
    FROM catalog_changes
    WHERE change_type IN ('CREATE', 'DROP')
), replayed AS (
    SELECT *, lag(kind) OVER (
        PARTITION BY owner, table_name ORDER BY event_at, log_no, event_id) AS kind_before
    FROM table_events
)
SELECT event_id AS request_id, table_name AS name_key,
    coalesce(kind_before = 'create', table_name IN (SELECT table_name FROM own_tables)) AS dropped
FROM replayed
WHERE kind = 'request'
UNION ALL
SELECT request_id, NULL, false FROM requests WHERE name_key IS NULL
