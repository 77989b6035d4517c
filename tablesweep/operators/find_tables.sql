-- The table that a request for Tmp_User_Scores would drop.
SELECT table_id, owner, table_name
FROM all_tables
WHERE owner = 'RECOMMENDATION' AND table_name = 'TMP_USER_SCORES'
