WITH spans AS (
    SELECT *, coalesce(valid_to > valid_from, true) AS covers,
           max(coalesce(valid_to, TIMESTAMP 'infinity'))
               OVER (PARTITION BY location_id, covers ORDER BY valid_from
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM location_history
)
SELECT location_id, count(*) AS n_versions, count(*) FILTER (valid_to IS NULL) AS n_open,
       count(*) FILTER (valid_to < valid_from) AS n_reversed,
       count(*) FILTER (covers AND valid_from < reach) AS n_overlaps,
       count(*) FILTER (covers AND valid_from > reach) AS n_gaps,
       n_open = 1 AND n_reversed = 0 AND n_overlaps = 0 AND n_gaps = 0 AS is_sound
FROM spans
GROUP BY location_id
