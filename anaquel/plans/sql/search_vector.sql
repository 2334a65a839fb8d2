-- uses: inverted_index
SELECT family_id,
       coalesce(list({'lexeme': lexeme, 'positions': positions} ORDER BY lexeme)
                    FILTER (lexeme IS NOT NULL), []) AS search_vector
FROM item_family LEFT JOIN inverted_index USING (family_id)
GROUP BY family_id
