SELECT a.*, CASE WHEN i.item_id IS NULL THEN 1 ELSE i.family_id END AS family_id
FROM assets a
LEFT JOIN item_master i ON i.item_id = a.item_id
