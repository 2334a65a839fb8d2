SELECT item_id,
       CASE WHEN length(item_code) >= 4 THEN substr(item_code, 1, length(item_code) - 4) END
           AS code_prefix
FROM item_master
