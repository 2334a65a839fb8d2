-- uses: update_from_join
SELECT CASE grouping(c.group_id, f.class_id, a.family_id)
            WHEN 0 THEN 'family' WHEN 1 THEN 'class' WHEN 3 THEN 'group' ELSE 'total' END AS tier,
       c.group_id, f.class_id, a.family_id, count(*) AS n_assets,
       count(*) FILTER (status = 'R') AS n_registered, count(*) FILTER (status = 'A') AS n_annulled,
       count(DISTINCT item_id) AS n_items
FROM update_from_join a
LEFT JOIN item_family f ON f.family_id = a.family_id
LEFT JOIN item_class c ON c.class_id = f.class_id
GROUP BY ROLLUP (c.group_id, f.class_id, a.family_id)
