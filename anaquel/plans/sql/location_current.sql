SELECT location_id, location_code, location_name, site_id, owner_id, status,
       coalesce(modified_at, changed_at) AS valid_from, seq AS last_seq
FROM location_changes
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY seq DESC) = 1 AND op <> 'DELETE'
UNION ALL
SELECT location_id, location_code, location_name, site_id, owner_id, status, valid_from, NULL
FROM location_history ANTI JOIN location_changes USING (location_id)
WHERE valid_to IS NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id
    ORDER BY valid_from DESC, location_code, location_name, site_id, owner_id, status) = 1
