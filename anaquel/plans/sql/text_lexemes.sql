-- The lexemes and positions of every family text and request description. Stemming goes through
-- the steps of the Snowball Spanish algorithm one by one; rv, r1 and r2 count the letters before
-- each region.
WITH texts AS (
    SELECT coalesce(family_code, '') || ' ' || coalesce(family_name, '') AS text FROM item_family
    UNION SELECT coalesce(new_code, '') || ' ' || coalesce(new_name, '') FROM hierarchy_changes
    UNION SELECT coalesce(family_code, '') || ' ' || coalesce(family_name, '') FROM catalog_rows
    UNION SELECT description FROM request_rows
), tokens AS (
    SELECT text, lower(unnest(found)) AS token, generate_subscripts(found, 1)::INTEGER AS place
    FROM (SELECT text, regexp_extract_all(text, '[\pL\p{Nd}]+') AS found FROM texts)
), words AS (
    SELECT DISTINCT token,
           regexp_replace(regexp_replace(token, '[^aeiouáéíóúü]', 'C', 'g'), '[^C]', 'V', 'g')
               AS shape
    FROM tokens
    WHERE token NOT IN (SELECT unnest(string_split('{stop_words}', ' ')))
), regions AS (
    SELECT token,
           length(regexp_extract(shape, '^(?:.C+V|VV+C|CV.|.*)')) AS rv,
           length(regexp_extract(shape, '^(?:C*V+C|.*)')) AS r1,
           length(regexp_extract(shape, '^(?:C*V+C+V+C|.*)')) AS r2,
           regexp_replace(token, '(me|se|sel[ao]s?|l[aeo]s?|nos)$', '') AS bare,
           regexp_extract(substr(bare, rv + 1), '(i[eé]ndo|[aá]ndo|[aeiáéí]r|yendo)$') AS form
    FROM words
), without_pronoun AS (
    SELECT token, rv, r1, r2,
           CASE WHEN bare = token OR form = '' OR (form = 'yendo' AND bare NOT LIKE '%uyendo')
                THEN token
                ELSE bare[:-length(form) - 1] || translate(form, 'áéí', 'aei') END AS word
    FROM regions
), endings AS (
    SELECT *,
           regexp_extract(word, '(anzas?|ic[oa]s?|ismos?|[ai]bles?|istas?|os[oa]s?|[ai]mientos?'
               || '|adoras?|ador|adores|ación|aciones|antes?|ancias?|logías?|ución|uciones|encias?'
               || '|a?mente|idad|idades|iv[ao]s?)$') AS ending,
           word[:-length(ending) - 1] AS base,
           regexp_extract(substr(word, rv + 1),
                          '(ya|ye|yan|yen|yeron|yendo|yo|yó|yas|yes|yais|yamos)$') AS y_ending,
           regexp_extract(substr(word, rv + 1), '(en|es|éis|emos'
               || '|[aei]r(?:ían|ías|án|ás|íais|ía|éis|íamos|emos|á|é)'
               || '|aba|ada|ida|ía|ara|iera|ad|ed'
               || '|id|ase|iese|aste|iste|an|aban|ían|aran|ieran|asen|iesen|aron|ieron|ado|ido|ando'
               || '|iendo|ió|ar|er|ir|as|abas|adas|idas|ías|aras|ieras|ases|ieses|ís|áis|abais|íais'
               || '|arais|ierais|aseis|ieseis|asteis|isteis|ados|idos|amos|ábamos|íamos|imos|áramos'
               || '|iéramos|iésemos|ásemos)$') AS verb_ending
    FROM without_pronoun
), without_suffix AS (
    SELECT token, rv,
           CASE WHEN ending <> '' AND length(base) >= if(ending = 'amente', r1, r2) THEN
                    CASE WHEN ending LIKE 'logía%' THEN base || 'log'
                         WHEN ending LIKE 'uci%' THEN base || 'u'
                         WHEN ending LIKE 'encia%' THEN base || 'ente'
                         ELSE base[:r2] || regexp_replace(substr(base, r2 + 1),
                             CASE WHEN regexp_matches(ending, '^(ador|aci|ante|ancia)') THEN 'ic$'
                                  WHEN ending = 'amente' THEN '(ativ|iv|os|ic|ad)$'
                                  WHEN ending = 'mente' THEN '(ante|able|ible)$'
                                  WHEN ending LIKE 'idad%' THEN '(abil|ic|iv)$'
                                  WHEN ending LIKE 'iv%' THEN 'at$' ELSE '$' END, '') END
                WHEN y_ending <> '' AND ends_with(word, 'u' || y_ending)
                    THEN word[:-length(y_ending) - 1]
                WHEN verb_ending IN ('en', 'es', 'éis', 'emos') AND word LIKE '%gu' || verb_ending
                    THEN word[:-length(verb_ending) - 2]
                ELSE word[:-length(verb_ending) - 1] END AS root
    FROM endings
), stems AS (
    SELECT token,
           CASE WHEN regexp_matches(root, 'gu[eé]$') AND length(root) - 2 >= rv THEN root[:-3]
                ELSE root[:rv] || regexp_replace(substr(root, rv + 1), '(os|[aoáíóeé])$', '')
           END AS stem
    FROM without_suffix
)
SELECT text,
       if(regexp_matches(token, '\p{Nd}'), token, translate(stem, 'áéíóú', 'aeiou')) AS lexeme,
       list(place ORDER BY place) AS positions
FROM tokens JOIN stems USING (token)
GROUP BY ALL
