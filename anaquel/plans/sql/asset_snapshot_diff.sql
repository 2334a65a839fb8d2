-- uses: asset_migration, classify_by_prefix
WITH placed AS (
    SELECT a.*, if(i.item_id IS NULL, 1, i.family_id) AS family_id,
           count(*) OVER (PARTITION BY a.item_id) AS item_frequency,
           (status = 'R' AND a.item_id IS NOT NULL) IS TRUE AS competes
    FROM assets a LEFT JOIN classify_by_prefix i ON i.item_id = a.item_id
), reclassified AS (
    SELECT asset_id, family_id
    FROM placed
    QUALIFY NOT competes OR row_number() OVER (
        PARTITION BY competes, family_id, serial_no, serial_ordinal
        ORDER BY item_frequency DESC, asset_id) = 1
)
SELECT asset_id,
       CASE WHEN o.asset_id IS NULL THEN 'added' WHEN n.asset_id IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       if(outcome = 'changed', ['family_id'], []) AS changed_fields,
       o.family_id AS old_family_id, n.family_id AS new_family_id
FROM asset_migration o FULL JOIN reclassified n USING (asset_id)
WHERE outcome <> 'changed' OR o.family_id IS DISTINCT FROM n.family_id
