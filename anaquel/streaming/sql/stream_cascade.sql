-- uses: stored_members
-- At each level, keeps the direct and inherited settings of a flag that differ from the one before.
WITH settings AS (
    SELECT table_name, record_id, CAST(NULL AS BIGINT) AS seq, active FROM stored_members
    UNION
    SELECT c.table_name, new_id, seq, new_active
    FROM hierarchy_changes c
    SEMI JOIN stored_members m ON m.table_name = c.table_name AND m.record_id = new_id
    WHERE op = 'UPDATE' AND new_active IS DISTINCT FROM old_active
), g AS (
    SELECT * FROM settings WHERE table_name = 'item_group'
    QUALIFY seq IS NULL OR active IS DISTINCT FROM
        lag(active) OVER (PARTITION BY record_id ORDER BY seq NULLS FIRST)
), c AS (
    SELECT *
    FROM (SELECT * FROM settings WHERE table_name = 'item_class'
          UNION ALL
          SELECT 'item_class', class_id, seq, false
          FROM item_class JOIN g ON record_id = group_id WHERE seq IS NOT NULL AND NOT g.active)
    QUALIFY seq IS NULL OR active IS DISTINCT FROM
        lag(active) OVER (PARTITION BY record_id ORDER BY seq NULLS FIRST)
), f AS (
    SELECT *
    FROM (SELECT * FROM settings WHERE table_name = 'item_family'
          UNION ALL
          SELECT 'item_family', family_id, seq, false
          FROM item_family JOIN c ON record_id = class_id WHERE seq IS NOT NULL AND NOT c.active)
    QUALIFY seq IS NULL OR active IS DISTINCT FROM
        lag(active) OVER (PARTITION BY record_id ORDER BY seq NULLS FIRST)
), annulments AS (
    SELECT record_id, min(seq) AS seq FROM f WHERE NOT active GROUP BY record_id
)
SELECT table_name, record_id, CAST(first(active ORDER BY seq DESC NULLS LAST) AS INTEGER) AS active,
       max(seq) AS cause_seq
FROM (SELECT * FROM g UNION ALL SELECT * FROM c UNION ALL SELECT * FROM f)
GROUP BY table_name, record_id
UNION ALL
SELECT 'item_master', item_id, if(seq IS NULL, active, 0), seq
FROM item_master LEFT JOIN annulments ON record_id = CASE WHEN active = 1 THEN family_id END
