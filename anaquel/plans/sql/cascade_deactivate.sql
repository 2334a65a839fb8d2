-- uses: deactivation_hits, change_stamps
WITH turned AS (
    SELECT * FROM deactivation_hits JOIN change_stamps USING (seq)
    WHERE table_name = 'item_family' AND was_active IS NOT FALSE
)
SELECT item_id, if(seq IS NULL, active, 0) AS active,
       if(seq IS NULL, annul_reason, 'ANULACION MASIVA POR ANULACION DE FAMILIA') AS annul_reason,
       if(seq IS NULL, annulled_at, changed_at) AS annulled_at,
       if(seq IS NULL, annulled_by, person_id) AS annulled_by
FROM item_master LEFT JOIN turned ON record_id = CASE WHEN active = 1 THEN family_id END
