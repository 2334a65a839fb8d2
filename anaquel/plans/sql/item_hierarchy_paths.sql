SELECT i.item_id, i.family_id, f.family_name, f.class_id, c.class_name, c.group_id, g.group_name,
       CASE WHEN NOT g.active THEN 'group' WHEN NOT c.active THEN 'class'
            WHEN NOT f.active THEN 'family' END AS inactive_tier,
       coalesce(i.active = 1, false) AND inactive_tier IS NOT NULL AS is_stranded
FROM item_master i
LEFT JOIN item_family f ON f.family_id = i.family_id
LEFT JOIN item_class c ON c.class_id = f.class_id
LEFT JOIN item_group g ON g.group_id = c.group_id
