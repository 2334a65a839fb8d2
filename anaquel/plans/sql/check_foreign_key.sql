-- uses: table_keys
WITH links AS (
    SELECT 'item_class.group_id' AS ref_name, 'item_group' AS table_name, group_id AS id
    FROM item_class
    UNION ALL SELECT 'item_family.class_id', 'item_class', class_id FROM item_family
    UNION ALL SELECT 'item_master.family_id', 'item_family', family_id FROM item_master
    UNION ALL SELECT 'item_master.parent_item_id', 'item_master', parent_item_id FROM item_master
    UNION ALL SELECT 'item_history.item_id', 'item_master', item_id FROM item_history
    UNION ALL SELECT 'assets.item_id', 'item_master', item_id FROM assets
    UNION ALL SELECT 'assets.specific_item_id', 'item_master', specific_item_id FROM assets
)
SELECT ref_name, id AS missing_id, count(*) AS n_rows
FROM links ANTI JOIN table_keys USING (table_name, id)
WHERE id IS NOT NULL
GROUP BY ALL
