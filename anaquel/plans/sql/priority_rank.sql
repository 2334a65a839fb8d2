-- uses: ranked_assets
SELECT asset_id, family_id, serial_no, serial_ordinal, priority_rank FROM ranked_assets
