-- Each requested table with the number and time span of its requests.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT table_id, table_name, count(*) AS n_requests,
    min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM own_tables JOIN requests ON name_key = table_name
GROUP BY ALL
