-- Each planned purge with each unplanned table whose folder it would delete.
WITH plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
), located AS (
    SELECT *, rtrim(folder, '/') || '/' AS prefix FROM plan WHERE folder <> ''
)
SELECT p.table_id, h.table_id AS harmed_table_id, h.owner AS harmed_owner,
    h.table_name AS harmed_table_name,
    CASE WHEN h.prefix = p.prefix THEN 'same' ELSE 'inside' END AS overlap
FROM located p JOIN located h ON starts_with(h.prefix, p.prefix)
WHERE p.planned AND p.table_type = 'MANAGED' AND NOT h.planned
