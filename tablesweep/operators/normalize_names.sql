-- The key of every request row, and whether its name is a plain identifier.
WITH requests AS (
    SELECT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
)
SELECT request_id, requested_name, name_key,
    coalesce(regexp_full_match(requested_name, '[A-Za-z0-9_]+'), false) AS is_plain
FROM requests
