-- The tables whose stored name holds a-z, with their upper-case twin.
WITH own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT t.table_id, t.table_name, twin.table_id AS twin_table_id
FROM own_tables t LEFT JOIN own_tables twin ON twin.table_name =
    translate(t.table_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE regexp_matches(t.table_name, '[a-z]')
