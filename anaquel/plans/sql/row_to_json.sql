SELECT family_id, CAST(to_json(f) AS VARCHAR) AS row_json FROM item_family f
