-- Per name, the requests within five seconds of another run's request for it.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), judged AS (
    SELECT name_key, requested_at, EXISTS (
        SELECT 1 FROM requests o
        WHERE o.name_key = r.name_key AND o.request_id <> r.request_id
            AND coalesce(o.run_id <> r.run_id, true)
            AND o.requested_at BETWEEN r.requested_at - INTERVAL 5 SECOND
                AND r.requested_at + INTERVAL 5 SECOND
    ) AS contested
    FROM requests r
    WHERE name_key IS NOT NULL
)
SELECT name_key, count(*) AS n_requests, count(*) FILTER (contested) AS n_contested,
    min(requested_at) FILTER (contested) AS first_contested_at
FROM judged
GROUP BY name_key
HAVING bool_or(contested)
