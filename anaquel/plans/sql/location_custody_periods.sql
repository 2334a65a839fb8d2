WITH spans AS (
    SELECT location_id, owner_id, valid_from, coalesce(valid_to, TIMESTAMP 'infinity') AS ends,
           max(ends) OVER (PARTITION BY location_id, owner_id ORDER BY valid_from
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM location_history
    WHERE owner_id IS NOT NULL AND ends > valid_from
), numbered AS (
    SELECT *, count(*) FILTER (reach < valid_from)
                  OVER (PARTITION BY location_id, owner_id ORDER BY valid_from) AS period
    FROM spans
)
SELECT location_id, owner_id, min(valid_from) AS period_start,
       nullif(max(ends), TIMESTAMP 'infinity') AS period_end, count(*) AS n_versions
FROM numbered
GROUP BY location_id, owner_id, period
