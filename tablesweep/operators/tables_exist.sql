-- Whether each request row names a table of the snapshot.
WITH requests AS (
    SELECT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT request_id, requested_name,
    EXISTS (SELECT 1 FROM own_tables WHERE table_name = name_key) AS table_exists
FROM requests
