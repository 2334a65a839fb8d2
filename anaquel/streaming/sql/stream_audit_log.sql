-- uses: audit_log
SELECT seq AS audit_id, * EXCLUDE (audit_id, seq) FROM audit_log
