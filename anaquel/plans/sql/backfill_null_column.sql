SELECT * REPLACE (coalesce(specific_item_id, item_id) AS specific_item_id) FROM assets
