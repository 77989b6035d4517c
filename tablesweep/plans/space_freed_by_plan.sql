-- The files and bytes under each planned table's folder.
WITH plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
), contents AS (
    SELECT DISTINCT table_id, file_path, size_bytes
    FROM plan JOIN storage_files ON starts_with(file_path, rtrim(folder, '/') || '/')
    WHERE planned AND folder <> ''
)
SELECT table_id, table_name, table_type, count(file_path) AS n_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes,
    CASE WHEN table_type = 'MANAGED' THEN n_bytes ELSE 0 END AS freed_bytes
FROM plan LEFT JOIN contents USING (table_id)
WHERE planned
GROUP BY table_id, table_name, table_type
