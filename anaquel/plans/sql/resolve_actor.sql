SELECT DISTINCT seq, CASE WHEN actor <> '' THEN actor ELSE db_user END AS actor
FROM hierarchy_changes
