-- uses: member_writes
SELECT * EXCLUDE (present)
FROM member_writes
QUALIFY row_number() OVER (PARTITION BY table_name, record_id ORDER BY last_seq DESC NULLS LAST) = 1
    AND present
