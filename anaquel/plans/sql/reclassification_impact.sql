-- uses: classify_by_prefix
SELECT previous_family_id AS old_family_id, family_id AS new_family_id,
       count(DISTINCT i.item_id) AS n_items, count(a.asset_id) AS n_assets,
       count(*) FILTER (a.status = 'R') AS n_registered
FROM classify_by_prefix i
LEFT JOIN assets a ON a.item_id = i.item_id
WHERE family_id IS DISTINCT FROM previous_family_id
GROUP BY ALL
