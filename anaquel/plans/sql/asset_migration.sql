-- uses: dedupe_by_priority
SELECT asset_id, item_id, coalesce(specific_item_id, item_id) AS specific_item_id, family_id,
       serial_no, serial_ordinal, status
FROM update_from_join ANTI JOIN dedupe_by_priority USING (asset_id)
