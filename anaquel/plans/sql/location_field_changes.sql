-- uses: audited_rows
SELECT record_id AS location_id, seq, field_name,
       old_row ->> field_name AS old_value, new_row ->> field_name AS new_value
FROM (SELECT *, unnest(json_keys(new_row)) AS field_name
      FROM audited_rows
      WHERE table_name = 'location' AND old_row IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value
