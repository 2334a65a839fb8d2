-- uses: text_lexemes
SELECT lexeme, family_id, positions, count(*) OVER (PARTITION BY lexeme) AS n_families
FROM item_family
JOIN text_lexemes ON text = coalesce(family_code, '') || ' ' || coalesce(family_name, '')
