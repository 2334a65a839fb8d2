SELECT DISTINCT seq, table_name, new_id AS record_id, old_active
FROM hierarchy_changes
WHERE op = 'UPDATE' AND NOT new_active AND old_active IS NOT FALSE
