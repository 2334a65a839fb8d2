SELECT * FROM assets WHERE status = 'R' AND item_id IS NOT NULL
