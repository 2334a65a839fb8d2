-- uses: text_lexemes, hierarchy_apply_changes
SELECT lexeme, record_id AS family_id, positions
FROM hierarchy_apply_changes
JOIN text_lexemes ON text = coalesce(member_code, '') || ' ' || coalesce(member_name, '')
WHERE table_name = 'item_family'
