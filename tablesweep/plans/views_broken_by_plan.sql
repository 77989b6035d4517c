-- Each planned table with each view that reads it, found breadth first.
WITH RECURSIVE plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
), reads AS (
    SELECT view_id, owner AS view_owner, view_name, unnest(sources) AS source FROM all_views
), broken(table_id, view_id, view_owner, view_name, depth) USING KEY (table_id, view_id) AS (
    SELECT table_id, view_id, view_owner, view_name, 1
    FROM plan JOIN reads ON source.owner = plan.owner AND source.object_name = table_name
    WHERE planned
    UNION ALL
    SELECT b.table_id, r.view_id, r.view_owner, r.view_name, b.depth + 1
    FROM broken b JOIN reads r ON source.owner = b.view_owner AND source.object_name = b.view_name
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.broken seen
        WHERE seen.table_id = b.table_id AND seen.view_id = r.view_id)
)
SELECT * FROM broken
