-- uses: update_from_join
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_frequency FROM update_from_join
)
SELECT asset_id, item_id, family_id, serial_no, serial_ordinal, item_frequency,
       row_number() OVER serial AS priority_rank, first_value(asset_id) OVER serial AS kept_asset_id
FROM counted
WHERE status = 'R' AND item_id IS NOT NULL
WINDOW serial AS (PARTITION BY family_id, serial_no, serial_ordinal
                  ORDER BY item_frequency DESC, asset_id)
