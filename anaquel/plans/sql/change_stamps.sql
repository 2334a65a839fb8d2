-- uses: resolve_actor, cast_columns
SELECT DISTINCT seq, c.changed_at, r.actor, p.person_id
FROM hierarchy_changes c JOIN resolve_actor r USING (seq) JOIN cast_columns p USING (seq)
