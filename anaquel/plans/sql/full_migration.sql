-- uses: catalog_migration as item_master, asset_migration
SELECT f.family_id, f.family_prefix, f.class_id, c.group_id,
       (SELECT count(*) FROM item_master i WHERE i.family_id = f.family_id) AS n_items,
       (SELECT count(*) FROM asset_migration a WHERE a.family_id = f.family_id) AS n_assets_kept,
       (SELECT count(*) FROM dedupe_by_priority a WHERE a.family_id = f.family_id)
           AS n_assets_removed
FROM item_family f
JOIN class_dimension c USING (class_id)
