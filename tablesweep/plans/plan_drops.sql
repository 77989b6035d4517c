-- Each table that the requests would drop, with its earliest request's statement.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT table_id, owner, table_name, count(*) AS n_requests,
    first(request_id ORDER BY requested_at, request_id) AS first_request_id,
    format('drop table recommendation.{} purge',
        first(requested_name ORDER BY requested_at, request_id)) AS statement
FROM own_tables JOIN requests ON name_key = table_name
GROUP BY table_id, owner, table_name
