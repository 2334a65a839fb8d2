SELECT * EXCLUDE (op, changed_at, modified_at), coalesce(modified_at, changed_at) AS valid_from,
       lead(CASE WHEN op = 'UPDATE' THEN modified_at END IGNORE NULLS)
           OVER (PARTITION BY location_id ORDER BY seq) AS valid_to
FROM (SELECT DISTINCT * FROM location_changes)
WHERE op <> 'DELETE'
