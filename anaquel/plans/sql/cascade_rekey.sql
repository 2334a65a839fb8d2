-- uses: stored_members
-- Applies one rekey per step to the whole hierarchy.
WITH RECURSIVE rekeys AS (
    SELECT row_number() OVER (ORDER BY seq) AS step, table_name AS level, old_id, new_id,
           if(table_name = 'item_group', 'item_class', 'item_family') AS below
    FROM (SELECT DISTINCT * FROM hierarchy_changes)
    WHERE op = 'UPDATE' AND old_id <> new_id AND table_name <> 'item_family'
), states AS (
    SELECT CAST(0 AS BIGINT) AS step, table_name, record_id AS former_id, record_id, parent_id
    FROM stored_members
    UNION ALL
    SELECT step, table_name, former_id,
           if(applies AND table_name = level AND record_id = old_id, new_id, record_id),
           if(applies AND table_name = below AND parent_id = old_id, new_id, parent_id)
    FROM (SELECT s.* EXCLUDE (step), r.*,
                 bool_or(table_name = level AND record_id = old_id) OVER ()
                     AND NOT bool_or(table_name = level AND record_id = new_id) OVER () AS applies
          FROM states s JOIN rekeys r ON r.step = s.step + 1)
)
SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT count(*) FROM rekeys)
