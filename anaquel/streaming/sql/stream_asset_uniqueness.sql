-- uses: update_from_join
SELECT asset_id, status, family_id, serial_no, serial_ordinal,
       min(asset_id) OVER (PARTITION BY status, family_id, serial_no, serial_ordinal)
           AS holder_asset_id
FROM update_from_join
WHERE status IN ('R', 'A')
  AND family_id IS NOT NULL AND serial_no IS NOT NULL AND serial_ordinal IS NOT NULL
QUALIFY asset_id > holder_asset_id
