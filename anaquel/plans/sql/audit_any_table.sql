-- uses: audited_rows
SELECT table_name, record_id, seq, op,
       CAST(old_row AS VARCHAR) AS old_values, CAST(new_row AS VARCHAR) AS new_values,
       if(old_row IS NULL, NULL,
          [field FOR field IN json_keys(new_row)
           IF (old_row ->> field) IS DISTINCT FROM (new_row ->> field)]) AS changed_fields
FROM audited_rows
