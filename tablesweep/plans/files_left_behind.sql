-- The files that are neither purged by the plan nor owned by a table that stays.
WITH plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
), holders AS (
    SELECT file_path, planned, table_type
    FROM (SELECT *, rtrim(folder, '/') || '/' AS prefix FROM plan WHERE folder <> '')
    JOIN storage_files ON starts_with(file_path, prefix)
)
SELECT DISTINCT file_path, size_bytes,
    CASE WHEN file_path IN (SELECT file_path FROM holders) THEN 'external' ELSE 'orphan' END
        AS cause
FROM storage_files
WHERE file_path NOT IN (SELECT file_path FROM holders WHERE NOT planned OR table_type = 'MANAGED')
