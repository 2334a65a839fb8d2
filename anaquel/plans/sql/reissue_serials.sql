-- uses: asset_migration, count_by_key
WITH clashes AS (
    SELECT a.*, first_value(asset_id) OVER (
               PARTITION BY status, family_id, serial_no, serial_ordinal
               ORDER BY coalesce(n_assets, 0) DESC, asset_id) AS holder_asset_id
    FROM asset_migration a LEFT JOIN count_by_key USING (item_id)
    WHERE status IN ('R', 'A')
      AND family_id IS NOT NULL AND serial_no IS NOT NULL AND serial_ordinal IS NOT NULL
)
SELECT asset_id, status, family_id, serial_ordinal, serial_no AS old_serial_no,
       (SELECT max(serial_no) FROM update_from_join u WHERE u.family_id = c.family_id)
           + row_number() OVER (PARTITION BY family_id ORDER BY asset_id) AS new_serial_no,
       holder_asset_id
FROM clashes c
WHERE asset_id <> holder_asset_id
