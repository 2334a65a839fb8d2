-- uses: stored_members
-- What each id holds from which seq on: the stored row, a written row, or nothing.
SELECT *, CAST(NULL AS BIGINT) AS last_seq, true AS present FROM stored_members
UNION
SELECT table_name, new_id, new_code, new_name,
       CASE WHEN table_name <> 'item_group' THEN new_parent_id END,
       CASE WHEN table_name = 'item_family' THEN new_prefix END,
       CASE WHEN table_name = 'item_group' THEN new_kind END,
       CASE WHEN table_name = 'item_group' THEN new_item_kind END, new_active, seq, true
FROM hierarchy_changes
WHERE op <> 'DELETE' AND new_id IS NOT NULL
UNION
SELECT table_name, old_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, seq, false
FROM hierarchy_changes
WHERE old_id IS NOT NULL AND (op = 'DELETE' OR (op = 'UPDATE' AND old_id IS DISTINCT FROM new_id))
