-- All, matching and blank requests per clock hour and caller.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT date_trunc('hour', requested_at) AS hour_start, caller, count(*) AS n_requests,
    count(table_id) AS n_matched, count(*) - count(name_key) AS n_blank
FROM requests LEFT JOIN own_tables ON table_name = name_key
GROUP BY ALL
