-- uses: classify_by_prefix
WITH changes AS (
    SELECT seq, op, location_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (seq, op)))) AS image
    FROM (SELECT DISTINCT * EXCLUDE (changed_at)
              REPLACE (replace(CAST(modified_at AS VARCHAR), ' ', 'T') AS modified_at)
          FROM location_changes)
), stored AS (
    SELECT * REPLACE (replace(CAST(registered_at AS VARCHAR), ' ', 'T') AS registered_at,
                      replace(CAST(annulled_at AS VARCHAR), ' ', 'T') AS annulled_at)
    FROM item_master
    WHERE item_code IS NOT NULL
), reclassified AS (
    SELECT stored.* REPLACE (c.family_id AS family_id)
    FROM stored JOIN classify_by_prefix c ON c.item_id = stored.item_id
)
SELECT 'location' AS table_name, location_id AS record_id, seq, op,
       CASE op WHEN 'DELETE' THEN image
               WHEN 'UPDATE' THEN lag(if(op = 'DELETE', NULL, image))
                                      OVER (PARTITION BY location_id ORDER BY seq) END AS old_row,
       if(op = 'DELETE', NULL, image) AS new_row
FROM changes
UNION ALL
SELECT 'item_master', stored.item_id, 0, 'UPDATE', to_json(stored), to_json(reclassified)
FROM stored JOIN reclassified ON reclassified.item_id = stored.item_id
