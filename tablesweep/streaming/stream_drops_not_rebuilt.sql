-- The requests for a standing table that no CREATE follows within an hour.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT request_id, table_id, caller, requested_at
FROM requests JOIN own_tables t ON table_name = name_key
WHERE NOT EXISTS (
    SELECT 1 FROM catalog_changes c
    WHERE change_type = 'CREATE' AND c.owner = t.owner AND c.table_name = t.table_name
        AND changed_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR)
