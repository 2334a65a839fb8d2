WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, piece_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT lang, row_number() OVER () AS piece_no,
                 regexp_extract_all(piece, '[^\x20\x09]+') AS words
          FROM pieces)
), occurrences AS (
    SELECT lang, unnest([1, 2, 3]) AS size, unnest([word, two, two || ' ' || third]) AS phrase
    FROM (SELECT lang, word, word || ' ' || lead(word) OVER piece AS two,
                 lead(word, 2) OVER piece AS third
          FROM words WINDOW piece AS (PARTITION BY piece_no ORDER BY place))
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences WHERE phrase IS NOT NULL GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(string_split(phrase, ' ')[:k], ' ') AS first_part,
           array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS rest
    FROM counts JOIN (VALUES (1), (2)) places (k) ON k < size
    WHERE f >= 10
), scored AS (
    SELECT c.lang, c.phrase, a, one.f AS l, other.f AS r,
           CAST(1000000::HUGEINT * a * a // (one.f::HUGEINT * other.f) AS BIGINT) AS score
    FROM cuts c
    -- Both parts always exist. Inner joins could be reordered to pair all phrases of a language.
    LEFT JOIN counts one ON one.lang = c.lang AND one.phrase = first_part
    LEFT JOIN counts other ON other.lang = c.lang AND other.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), standing_alone AS (
    SELECT * FROM scored s
    ANTI JOIN (SELECT lang, unnest([first_part, rest]) AS part, a FROM cuts) longer
        ON longer.lang = s.lang AND part = s.phrase AND 100 * longer.a >= 50 * s.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing_alone
JOIN (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
