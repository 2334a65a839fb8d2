WITH feed AS (
    SELECT DISTINCT * FROM location_changes WHERE op <> 'DELETE'
), backdated AS (
    SELECT seq, location_id, modified_at, owner_id
    FROM feed
    WHERE modified_at < changed_at - INTERVAL 24 HOURS
), versions AS (
    SELECT seq, location_id, owner_id, coalesce(modified_at, changed_at) AS valid_from,
           NULL AS valid_to
    FROM feed
    UNION ALL
    SELECT NULL, location_id, owner_id, valid_from, valid_to FROM location_history
), closed AS (
    SELECT *, (SELECT min({'seq': c.seq, 'time': c.modified_at})
               FROM feed c
               WHERE c.location_id = v.location_id AND op = 'UPDATE' AND modified_at IS NOT NULL
                 AND (v.seq IS NULL OR c.seq > v.seq)) AS closer
    FROM versions v
), valid AS (
    SELECT b.seq, v.seq AS recorded_seq, valid_from AS recorded_from, v.owner_id AS recorded_owner_id,
           count(*) OVER (PARTITION BY b.seq) AS n_valid,
           count(*) FILTER (v.owner_id IS DISTINCT FROM b.owner_id) OVER (PARTITION BY b.seq)
               AS n_other_owner
    FROM backdated b JOIN closed v USING (location_id)
    WHERE (v.seq IS NULL OR v.seq < b.seq) AND valid_from <= modified_at
      AND (coalesce(valid_to, if(closer.seq < b.seq, closer.time, NULL)) > modified_at) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY b.seq
                               ORDER BY valid_from DESC, v.seq DESC NULLS LAST, v.owner_id) = 1
)
SELECT b.*, coalesce(n_valid, 0) AS n_valid, coalesce(n_other_owner, 0) AS n_other_owner,
       recorded_seq, recorded_from, recorded_owner_id
FROM backdated b LEFT JOIN valid USING (seq)
