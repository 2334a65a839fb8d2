WITH changes AS (
    SELECT DISTINCT * REPLACE (if(actor <> '', actor, db_user) AS actor) FROM hierarchy_changes
), marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY actor ORDER BY changed_at)
                           + INTERVAL 30 MINUTES AS after_pause
    FROM changes
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY actor ORDER BY changed_at) AS session_no
    FROM marked
)
SELECT actor, min(changed_at) AS session_start, max(changed_at) AS session_end,
       min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_changes,
       count(*) FILTER (op = 'DELETE') AS n_deletes,
       count(*) FILTER (op = 'UPDATE' AND NOT new_active AND old_active IS NOT FALSE)
           AS n_deactivations
FROM numbered
GROUP BY actor, session_no
