-- uses: ranked_assets
SELECT asset_id, item_id, family_id, item_frequency FROM ranked_assets
