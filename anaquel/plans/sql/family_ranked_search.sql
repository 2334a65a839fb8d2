-- uses: inverted_index
WITH entries AS (
    SELECT lexeme, family_id, CAST(n_families AS DOUBLE) AS n, CAST(len(positions) AS DOUBLE) AS f,
           (SELECT count(*) FROM item_family) AS n_all,
           sum(len(positions)) OVER (PARTITION BY family_id)
               / (sum(len(positions)) OVER () / (SELECT count(*) FROM item_family)) AS stretch
    FROM inverted_index
), scored AS (
    SELECT text AS description, family_id,
           sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * stretch)))
               AS score
    FROM text_lexemes JOIN entries USING (lexeme)
    WHERE text IN (SELECT description FROM request_rows)
    GROUP BY ALL
)
SELECT description,
       CAST(row_number() OVER (PARTITION BY description ORDER BY round(score, 6) DESC, family_id)
            AS INTEGER) AS rank_no,
       family_id, score
FROM scored
QUALIFY rank_no <= 10
