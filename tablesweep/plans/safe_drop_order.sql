-- Each planned table's wave: the length of the longest chain of keys that leads to it.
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
), blocked AS (
    SELECT top AS table_id FROM below
    WHERE table_id IN (SELECT table_id FROM plan WHERE NOT planned)
        OR table_id IN (SELECT top FROM below WHERE top = table_id)
), chains(table_id, n_tables) AS (
    SELECT table_id, 1 FROM plan WHERE planned AND table_id NOT IN (SELECT * FROM blocked)
    UNION
    SELECT parent, n_tables + 1 FROM chains JOIN links ON child = table_id
    WHERE parent NOT IN (SELECT * FROM blocked)
)
SELECT table_id, table_name, max(n_tables) AS wave
FROM plan LEFT JOIN chains USING (table_id)
WHERE planned
GROUP BY ALL
