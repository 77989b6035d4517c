-- The unplanned tables idle since before December 2024 that nothing else mentions.
WITH plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
), reads AS (
    SELECT view_id, owner AS view_owner, view_name, unnest(sources) AS source FROM all_views
)
SELECT table_id, table_name, greatest(created_at, last_read_at) AS idle_since, num_rows
FROM plan p
WHERE owner = 'RECOMMENDATION' AND NOT planned AND idle_since < TIMESTAMP '2024-12-01'
    AND NOT EXISTS (
        SELECT 1 FROM reads WHERE source.owner = p.owner AND source.object_name = p.table_name)
    AND NOT EXISTS (
        SELECT 1 FROM foreign_keys WHERE parent_table_id = table_id AND child_table_id <> table_id)
    AND NOT EXISTS (
        SELECT 1 FROM catalog_changes c WHERE c.owner = p.owner AND c.table_name = p.table_name)
