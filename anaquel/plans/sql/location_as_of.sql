SELECT location_id, CAST(cutoff AS DATE) AS as_of_date,
       count(*) OVER (PARTITION BY location_id, cutoff) AS n_valid,
       valid_from, location_name, site_id, owner_id, status
FROM location_history
JOIN generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH) t(cutoff)
  ON valid_from <= cutoff AND coalesce(valid_to > cutoff, true)
QUALIFY row_number() OVER (PARTITION BY location_id, cutoff
                           ORDER BY valid_from DESC, location_name, site_id, owner_id, status) = 1
