SELECT 'item_group' AS table_name, group_id AS record_id, group_code AS member_code,
       group_name AS member_name, CAST(NULL AS BIGINT) AS parent_id,
       CAST(NULL AS VARCHAR) AS family_prefix, kind, item_kind, active
FROM item_group
UNION ALL
SELECT 'item_class', class_id, class_code, class_name, group_id, NULL, NULL, NULL, active
FROM item_class
UNION ALL
SELECT 'item_family', family_id, family_code, family_name, class_id, family_prefix, NULL, NULL,
       active
FROM item_family
