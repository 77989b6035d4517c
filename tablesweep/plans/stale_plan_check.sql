-- The last CREATE or DROP of each planned table at or after its last request.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
), planned AS (
    SELECT table_id, owner, table_name, max(requested_at) AS last_requested_at
    FROM own_tables JOIN requests ON name_key = table_name
    GROUP BY ALL
)
SELECT table_id, p.table_name, last_requested_at, change_id,
    CASE change_type WHEN 'CREATE' THEN 'recreated' WHEN 'DROP' THEN 'gone' ELSE 'current' END
        AS verdict
FROM planned p LEFT JOIN catalog_changes c
    ON c.owner = p.owner AND c.table_name = p.table_name
    AND change_type IN ('CREATE', 'DROP') AND changed_at >= last_requested_at
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY changed_at DESC, change_id DESC) = 1
