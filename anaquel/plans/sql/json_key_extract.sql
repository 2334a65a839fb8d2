-- uses: audit_log
SELECT seq, CAST(old_values ->> 'class_id' AS BIGINT) AS old_value,
       CAST(new_values ->> 'class_id' AS BIGINT) AS new_value
FROM audit_log
