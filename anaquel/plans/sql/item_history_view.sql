-- uses: history_join
SELECT * FROM history_join
UNION ALL BY NAME
SELECT *, 0 AS version_no FROM item_master
