-- uses: member_writes
WITH changes AS (
    SELECT DISTINCT *, CASE WHEN op = 'INSERT' THEN new_id ELSE old_id END AS id
    FROM hierarchy_changes
), judged AS (
    SELECT seq, c.table_name, op, id AS record_id,
           CASE WHEN op = 'INSERT' THEN CASE WHEN present THEN 'already_there' END
                WHEN present IS NOT TRUE THEN 'not_there'
                WHEN old_code IS DISTINCT FROM member_code OR old_name IS DISTINCT FROM member_name
                  OR old_active IS DISTINCT FROM active
                  OR (c.table_name <> 'item_group' AND old_parent_id IS DISTINCT FROM parent_id)
                  OR (c.table_name = 'item_family' AND old_prefix IS DISTINCT FROM family_prefix)
                  OR (c.table_name = 'item_group' AND (old_kind IS DISTINCT FROM kind
                                                    OR old_item_kind IS DISTINCT FROM item_kind))
                THEN 'stale_row' END AS problem
    FROM changes c
    LEFT JOIN member_writes w
           ON w.table_name = c.table_name AND w.record_id = id AND coalesce(last_seq < seq, true)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY last_seq DESC NULLS LAST) = 1
)
SELECT * FROM judged WHERE problem IS NOT NULL
