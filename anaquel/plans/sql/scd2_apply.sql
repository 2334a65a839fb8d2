-- uses: scd2_history
SELECT * FROM scd2_history
UNION ALL BY NAME
SELECT * REPLACE (coalesce(valid_to, (
    SELECT arg_min(modified_at, c.seq) FROM location_changes c
    WHERE c.location_id = h.location_id AND op = 'UPDATE' AND modified_at IS NOT NULL)) AS valid_to)
FROM location_history h
