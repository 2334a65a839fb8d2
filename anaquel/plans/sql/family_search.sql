-- uses: inverted_index
WITH searches AS (
    SELECT description, CAST(count(DISTINCT lexeme) AS INTEGER) AS n_terms
    FROM request_rows LEFT JOIN text_lexemes ON text = description
    WHERE description IS NOT NULL
    GROUP BY description
), matches AS (
    SELECT description, family_id
    FROM searches JOIN text_lexemes ON text = description JOIN inverted_index USING (lexeme)
    GROUP BY description, family_id, n_terms
    HAVING count(*) = n_terms
)
SELECT description, n_terms, count(family_id) AS n_families, min(family_id) AS first_family_id
FROM searches LEFT JOIN matches USING (description)
GROUP BY ALL
