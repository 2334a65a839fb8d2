-- uses: dedupe_by_priority
SELECT * FROM assets ANTI JOIN dedupe_by_priority USING (asset_id)
