-- The tables present after all events.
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
), last_events AS (
    SELECT * FROM table_events
    QUALIFY row_number() OVER (
        PARTITION BY owner, table_name ORDER BY event_at DESC, log_no DESC, event_id DESC) = 1
)
SELECT owner, table_name, coalesce(event_at, created_at) AS created_at, event_id AS change_id
FROM all_tables FULL JOIN last_events USING (owner, table_name)
WHERE kind IS NULL OR kind = 'create'
