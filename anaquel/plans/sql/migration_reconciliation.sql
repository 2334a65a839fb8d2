-- uses: dedupe_by_priority
SELECT a.item_id, a.family_id, count(*) AS n_before, count(d.asset_id) AS n_removed,
       count(*) FILTER (d.asset_id IS NULL) AS n_after,
       count(*) FILTER (rival.item_id <> a.item_id) AS n_lost_to_other_item,
       count(a.item_id) FILTER (d.asset_id IS NULL AND a.specific_item_id IS NULL) AS n_backfilled
FROM update_from_join a
LEFT JOIN dedupe_by_priority d ON d.asset_id = a.asset_id
LEFT JOIN assets rival ON rival.asset_id = d.kept_asset_id
GROUP BY ALL
