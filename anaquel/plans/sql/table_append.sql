-- uses: stored_members
WITH stored AS (
    SELECT table_name, record_id, member_code, member_name, parent_id, active,
           CAST(NULL AS BIGINT) AS seq
    FROM stored_members
), offered AS (
    SELECT * FROM stored
    UNION ALL
    SELECT table_name, new_id, new_code, new_name,
           CASE WHEN table_name <> 'item_group' THEN new_parent_id END, new_active, seq
    FROM hierarchy_changes
    WHERE op = 'INSERT' AND new_id IS NOT NULL
), g AS (
    SELECT * FROM offered WHERE table_name = 'item_group'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq NULLS FIRST) = 1
), c AS (
    SELECT * FROM offered
    WHERE table_name = 'item_class'
      AND (seq IS NULL OR parent_id IS NULL OR parent_id IN (SELECT record_id FROM g))
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq NULLS FIRST) = 1
), f AS (
    SELECT * FROM offered
    WHERE table_name = 'item_family'
      AND (seq IS NULL OR parent_id IS NULL OR parent_id IN (SELECT record_id FROM c))
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq NULLS FIRST) = 1
)
SELECT * FROM g UNION ALL SELECT * FROM c UNION ALL SELECT * FROM f
