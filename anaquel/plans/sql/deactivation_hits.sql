-- uses: stored_members, deactivation_transitions
-- Each time that a member is set false, with its flag just before.
WITH direct AS (
    SELECT table_name, record_id, active, seq
    FROM stored_members JOIN deactivation_transitions USING (table_name, record_id)
), g AS (
    SELECT * FROM direct WHERE table_name = 'item_group'
), c AS (
    SELECT * FROM direct WHERE table_name = 'item_class'
    UNION ALL
    SELECT 'item_class', class_id, child.active, min(seq)
    FROM item_class child JOIN g ON g.record_id = group_id AND g.active IS NOT FALSE GROUP BY ALL
), f AS (
    SELECT * FROM direct WHERE table_name = 'item_family'
    UNION ALL
    SELECT 'item_family', family_id, child.active, min(seq)
    FROM item_family child JOIN c ON c.record_id = class_id AND c.active IS NOT FALSE GROUP BY ALL
)
SELECT seq, depth, table_name, record_id,
       CASE WHEN seq = min(seq) OVER (PARTITION BY depth, record_id) THEN active ELSE false END
           AS was_active
FROM (SELECT 1 AS depth, * FROM g UNION ALL SELECT 2, * FROM c UNION ALL SELECT 3, * FROM f)
