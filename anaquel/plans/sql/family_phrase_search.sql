-- uses: inverted_index
WITH asked AS (
    SELECT text AS description, lexeme, unnest(positions) AS place
    FROM text_lexemes SEMI JOIN request_rows ON text = description
), sizes AS (
    SELECT description, count(*) AS n_places, count(DISTINCT lexeme) AS n_terms FROM asked GROUP BY ALL
), met AS (
    SELECT description, family_id, n_places, n_terms, lexeme, place, unnest(positions) AS found
    FROM asked JOIN sizes USING (description) JOIN inverted_index USING (lexeme)
), phrases AS (
    SELECT description, family_id, min(found) AS start
    FROM met
    GROUP BY description, family_id, n_places, found - place
    HAVING count(*) = n_places
), next_uses AS (
    SELECT description, family_id, a.n_terms, a.found AS start, b.lexeme, min(b.found) AS reach
    FROM met a JOIN met b USING (description, family_id)
    WHERE b.found >= a.found
    GROUP BY ALL
), spans AS (
    SELECT description, family_id, max(reach) - start + 1 AS span
    FROM next_uses
    GROUP BY description, family_id, n_terms, start
    HAVING count(*) = n_terms
)
SELECT description, family_id, CAST(count(DISTINCT start) AS INTEGER) AS n_phrases,
       min(start) AS first_position, min(span) AS min_span
FROM spans LEFT JOIN phrases USING (description, family_id)
GROUP BY ALL
