-- Per script and table, the CREATEs that no request or DROP of the same run came just before.
WITH requests AS (
    SELECT DISTINCT *, translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name_key
    FROM drop_requests
    WHERE requested_name <> ''
), table_events AS (
    SELECT 'RECOMMENDATION' AS owner, name_key AS table_name, requested_at AS event_at,
        0 AS log_no, request_id AS event_id, false AS creates, run_id, script
    FROM requests
    UNION
    SELECT owner, table_name, changed_at, 1, change_id, change_type = 'CREATE', run_id, script
    FROM catalog_changes
    WHERE change_type IN ('CREATE', 'DROP')
), judged AS (
    SELECT *, lag(creates, 1, true) OVER in_run AS unguarded
    FROM table_events
    WHERE run_id IS NOT NULL
    WINDOW in_run AS (PARTITION BY run_id, owner, table_name ORDER BY event_at, log_no, event_id)
)
SELECT script, owner, table_name, count(*) AS n_creates,
    count(*) FILTER (unguarded) AS n_unguarded,
    max(event_at) FILTER (unguarded) AS last_unguarded_at
FROM judged
WHERE creates AND script IS NOT NULL
GROUP BY script, owner, table_name
HAVING n_unguarded > 0
