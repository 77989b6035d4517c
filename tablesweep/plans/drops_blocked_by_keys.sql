-- The keys that other tables hold to a planned table.
WITH plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
)
SELECT constraint_id, p.table_id, p.table_name, child_table_id, c.owner AS child_owner,
    c.table_name AS child_table_name, c.planned AS child_planned
FROM foreign_keys
JOIN plan p ON p.table_id = parent_table_id
JOIN plan c ON c.table_id = child_table_id
WHERE p.planned AND p.table_id <> c.table_id
