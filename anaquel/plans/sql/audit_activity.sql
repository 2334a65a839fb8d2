-- uses: audit_field_changes
SELECT if(c.actor <> '', c.actor, db_user) AS actor,
       CAST(date_trunc('month', changed_at) AS DATE) AS month_start, table_name,
       count(*) FILTER (op = 'INSERT') AS n_inserts, count(*) FILTER (op = 'UPDATE') AS n_updates,
       count(*) FILTER (op = 'DELETE') AS n_deletes,
       count(*) FILTER (op = 'UPDATE' AND seq NOT IN (SELECT seq FROM audit_field_changes))
           AS n_unchanged,
       count(*) FILTER (op = 'UPDATE' AND NOT new_active AND old_active IS NOT FALSE)
           AS n_deactivations,
       count(DISTINCT if(op = 'DELETE', old_id, new_id)) AS n_records
FROM (SELECT DISTINCT * FROM hierarchy_changes) c
GROUP BY 1, 2, 3
