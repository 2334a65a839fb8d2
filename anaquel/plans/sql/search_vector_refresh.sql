-- uses: stream_search_index
SELECT record_id AS family_id,
       coalesce((SELECT list({'lexeme': lexeme, 'positions': positions} ORDER BY lexeme)
                 FROM stream_search_index p WHERE p.family_id = record_id), []) AS search_vector,
       stored.family_id IS NULL OR member_code IS DISTINCT FROM family_code
           OR member_name IS DISTINCT FROM family_name AS refreshed
FROM hierarchy_apply_changes
LEFT JOIN item_family stored ON stored.family_id = record_id
WHERE table_name = 'item_family'
