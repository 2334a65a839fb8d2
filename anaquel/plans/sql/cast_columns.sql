SELECT DISTINCT seq, actor,
       CASE WHEN regexp_full_match(actor, ' *[+-]?[0-9]+ *') THEN try_cast(actor AS BIGINT) END
           AS person_id
FROM hierarchy_changes
