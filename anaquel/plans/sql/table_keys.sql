SELECT 'item_group' AS table_name, group_id AS id FROM item_group
UNION ALL SELECT 'item_class', class_id FROM item_class
UNION ALL SELECT 'item_family', family_id FROM item_family
UNION ALL SELECT 'item_master', item_id FROM item_master
UNION ALL SELECT 'assets', asset_id FROM assets
