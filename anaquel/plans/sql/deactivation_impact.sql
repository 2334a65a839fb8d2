-- uses: stored_members
WITH RECURSIVE live AS (
    SELECT *, CASE table_name WHEN 'item_class' THEN 'item_group' ELSE 'item_class' END AS above
    FROM stored_members WHERE active IS NOT FALSE
), reached AS (
    SELECT table_name, record_id, table_name AS level, record_id AS id FROM live
    UNION ALL
    SELECT r.table_name, r.record_id, child.table_name, child.record_id
    FROM reached r JOIN live child ON child.above = r.level AND child.parent_id = r.id
)
SELECT table_name, record_id,
       count(DISTINCT id) FILTER (level = 'item_class') AS n_classes,
       count(DISTINCT id) FILTER (level = 'item_family') AS n_families,
       count(DISTINCT i.item_id) AS n_items, count(*) FILTER (status = 'R') AS n_registered_assets
FROM stored_members
LEFT JOIN reached USING (table_name, record_id)
LEFT JOIN (SELECT * FROM item_master WHERE active = 1) i
       ON i.family_id = CASE WHEN level = 'item_family' THEN id END
LEFT JOIN assets a ON a.item_id = i.item_id
GROUP BY ALL
