-- uses: deactivation_hits, change_stamps
SELECT row_number() OVER (ORDER BY seq, depth, record_id) AS audit_id, seq, table_name, record_id,
       was_active, actor, changed_at
FROM deactivation_hits JOIN change_stamps USING (seq)
