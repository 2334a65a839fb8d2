-- uses: csv_catalog_scan as catalog_rows, family_dimension as item_family, classify_by_prefix
SELECT i.item_id, f.family_id, c.class_id, g.group_id, f.family_name, c.class_name, g.group_name,
       i.match_status
FROM classify_by_prefix i
JOIN item_family f
  ON f.family_id = CASE WHEN i.match_status = 'null_code' THEN 1 ELSE i.family_id END
JOIN class_dimension c ON c.class_id = f.class_id
JOIN group_dimension g ON g.group_id = c.group_id
