-- Each requested table with the first reason to hold it back, or else the wave to drop it in.
WITH RECURSIVE requested AS (
    SELECT table_id, owner, table_name, table_type, folder, max(requested_at) AS last_requested_at
    FROM all_tables JOIN drop_requests ON requested_name <> '' AND table_name =
        translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHERE owner = 'RECOMMENDATION'
    GROUP BY ALL
), checked AS (
    SELECT table_id, table_name, coalesce(
        (SELECT first(if(change_type = 'CREATE', 'recreated', 'gone')
                ORDER BY changed_at DESC, change_id DESC)
            FROM catalog_changes c
            WHERE c.owner = r.owner AND c.table_name = r.table_name
                AND change_type IN ('CREATE', 'DROP') AND changed_at >= last_requested_at),
        (SELECT any_value('read_by_view')
            FROM (SELECT unnest(sources) AS source FROM all_views)
            WHERE source.owner = r.owner AND source.object_name = r.table_name),
        (SELECT any_value('shared_folder')
            FROM all_tables o
            WHERE r.table_type = 'MANAGED' AND o.table_id <> r.table_id
                AND r.folder <> '' AND o.folder <> ''
                AND (starts_with(o.folder || '/', rtrim(r.folder, '/') || '/')
                    OR starts_with(r.folder || '/', rtrim(o.folder, '/') || '/')))
    ) AS hold_reason
    FROM requested r
), dropped AS (
    SELECT owner, table_name
    FROM catalog_changes
    WHERE change_type IN ('CREATE', 'DROP')
    GROUP BY ALL
    HAVING last(change_type ORDER BY changed_at, change_id) = 'DROP'
), links AS (
    SELECT parent_table_id AS parent, child_table_id AS child
    FROM foreign_keys
    WHERE parent <> child
        AND child IN (SELECT table_id FROM all_tables ANTI JOIN dropped USING (owner, table_name))
), staying(table_id) AS (
    (SELECT table_id FROM all_tables EXCEPT SELECT table_id FROM checked WHERE hold_reason IS NULL)
), below(top, table_id) AS (
    SELECT parent, child FROM links
    UNION
    SELECT top, child FROM below JOIN links ON parent = table_id
), approved AS (
    SELECT table_id FROM checked WHERE hold_reason IS NULL
    EXCEPT
    SELECT top FROM below
    WHERE table_id IN (SELECT * FROM staying)
        OR table_id IN (SELECT top FROM below WHERE top = table_id)
), chains(table_id, n_tables) AS (
    SELECT table_id, 1 FROM approved
    UNION
    SELECT parent, n_tables + 1 FROM chains JOIN links ON child = table_id
    WHERE parent IN (SELECT * FROM approved)
), waves AS (
    SELECT table_id, max(n_tables) AS wave FROM chains GROUP BY table_id
)
SELECT table_id, table_name,
    coalesce(hold_reason, CASE WHEN wave IS NULL THEN 'foreign_key' END) AS hold_reason, wave
FROM checked LEFT JOIN waves USING (table_id)
