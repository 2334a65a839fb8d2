-- uses: unknown_codes
-- Two codes are one edit apart if they have the same head and tail around at most one character.
WITH codes AS (
    SELECT true AS typed, stripped_code AS code FROM unknown_codes
    UNION SELECT false, item_code FROM item_master
), cuts AS (
    SELECT typed, code, substr(code, 1, i) AS head, substr(code, i + gap + 1) AS tail
    FROM (SELECT *, unnest(range(length(code) + 1)) AS i FROM codes), range(2) gaps(gap)
)
SELECT t.code AS stripped_code,
       coalesce(list(DISTINCT s.code ORDER BY s.code) FILTER (s.code IS NOT NULL), [])
           AS candidates,
       count(DISTINCT s.code) AS n_candidates
FROM (SELECT * FROM cuts WHERE typed) t
LEFT JOIN (SELECT * FROM cuts WHERE NOT typed) s USING (head, tail)
GROUP BY t.code
