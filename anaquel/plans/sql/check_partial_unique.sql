-- uses: update_from_join
SELECT status, family_id, serial_no, serial_ordinal, count(*) AS n_assets,
       min(asset_id) AS first_asset_id,
       CASE WHEN status = 'A' THEN count(*)
            ELSE count(*) FILTER (item_id IS NULL) + least(count(item_id), 1) END AS n_left
FROM update_from_join
WHERE status IN ('R', 'A')
  AND family_id IS NOT NULL AND serial_no IS NOT NULL AND serial_ordinal IS NOT NULL
GROUP BY status, family_id, serial_no, serial_ordinal
HAVING count(*) > 1
