-- Each view's outages: the merged absences of all tables below it.
WITH RECURSIVE requests AS (
    SELECT DISTINCT *, translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name_key
    FROM drop_requests
    WHERE requested_name <> ''
), table_events AS (
    SELECT 'RECOMMENDATION' AS owner, name_key AS table_name, requested_at AS event_at,
        0 AS log_no, request_id AS event_id, false AS creates, run_id, script
    FROM requests
    UNION
    SELECT owner, table_name, changed_at, 1, change_id, change_type = 'CREATE', run_id, script
    FROM catalog_changes
    WHERE change_type IN ('CREATE', 'DROP')
), absences AS (
    SELECT owner, table_name, event_at AS since,
        coalesce(lead(event_at) OVER timeline, 'infinity') AS until
    FROM table_events SEMI JOIN all_tables USING (owner, table_name)
    WINDOW timeline AS (PARTITION BY owner, table_name ORDER BY event_at, log_no, event_id)
    QUALIFY NOT creates AND since < until
), direct AS (
    SELECT view_id, owner AS view_owner, view_name, unnest(sources) AS source FROM all_views
), reads(view_id, owner, table_name) AS (
    SELECT view_id, source.owner, source.object_name FROM direct
    UNION
    SELECT r.view_id, source.owner, source.object_name
    FROM reads r JOIN direct ON view_owner = r.owner AND view_name = r.table_name
), marked AS (
    SELECT view_id, since, until, coalesce(since > max(until) OVER earlier, true) AS starts
    FROM reads JOIN absences USING (owner, table_name)
    WINDOW earlier AS (
        PARTITION BY view_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), outages AS (
    SELECT view_id, min(since) AS since, max(until) AS until
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY view_id ORDER BY since) AS n FROM marked)
    GROUP BY view_id, n
)
SELECT view_id, count(*) AS n_outages,
    coalesce(sum(epoch_us(until) - epoch_us(since)), 0)::BIGINT AS down_micros,
    max(since) FILTER (isinf(until)) AS down_since
FROM outages
GROUP BY view_id
