-- Every unmatched key with every table one edit away, by comparing all pairs.
-- Names are compared by code point, where levenshtein() would compare bytes.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
), missed AS (
    SELECT name_key, count(*) AS n_requests
    FROM requests
    WHERE name_key IS NOT NULL AND name_key NOT IN (SELECT table_name FROM own_tables)
    GROUP BY ALL
), pairs AS (
    SELECT name_key, table_id, table_name, n_requests,
        unnest(range(1, greatest(length(name_key), length(table_name)) + 1)) AS i
    FROM missed JOIN own_tables ON abs(length(name_key) - length(table_name)) <= 1
    -- One edit changes at most the four bytes of a code point.
    WHERE levenshtein(name_key, table_name) <= 4
)
SELECT DISTINCT name_key, table_id, table_name, n_requests
FROM pairs
WHERE left(name_key, i - 1) = left(table_name, i - 1) AND (
    substr(name_key, i + 1) = substr(table_name, i + 1)
    OR substr(name_key, i + 1) = substr(table_name, i)
    OR substr(name_key, i) = substr(table_name, i + 1))
