-- The groups of tables that reach each other by keys and hold a planned table.
WITH RECURSIVE plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
), links AS (
    SELECT DISTINCT parent_table_id AS parent, child_table_id AS child
    FROM foreign_keys
    WHERE parent_table_id <> child_table_id
        AND parent_table_id IN (SELECT table_id FROM all_tables)
        AND child_table_id IN (SELECT table_id FROM all_tables)
), below(top, table_id) AS (
    SELECT parent, child FROM links
    UNION
    SELECT top, child FROM below JOIN links ON parent = table_id
), members AS (
    SELECT a.top AS table_id, min(a.table_id) AS group_id, count(*) AS group_size
    FROM below a JOIN below b ON a.top = b.table_id AND a.table_id = b.top
    GROUP BY a.top
)
SELECT table_id, group_id, group_size, planned
FROM members JOIN plan USING (table_id)
QUALIFY bool_or(planned) OVER (PARTITION BY group_id)
