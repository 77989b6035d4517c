-- Each CREATE with the next event on its table.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), table_events AS (
    SELECT 'RECOMMENDATION' AS owner, name_key AS table_name, requested_at AS event_at,
        0 AS log_no, request_id AS event_id, 'request' AS kind, run_id
    FROM requests
    WHERE name_key IS NOT NULL
    UNION
    SELECT owner, table_name, changed_at, 1, change_id, lower(change_type), run_id
    FROM catalog_changes
    WHERE change_type IN ('CREATE', 'DROP')
)
SELECT event_id AS change_id, owner, table_name, event_at AS created_at,
    lead(event_at) OVER timeline AS ended_at, lead(kind) OVER timeline AS ended_by,
    coalesce(lead(run_id) OVER timeline <> run_id, false) AS by_other_run
FROM table_events
WINDOW timeline AS (PARTITION BY owner, table_name ORDER BY event_at, log_no, event_id)
QUALIFY kind = 'create'
