WITH RECURSIVE accidents AS ${timed_accidents}, links AS (
    SELECT a.id_accidente AS here, b.id_accidente AS there
    FROM accidents a JOIN accidents b USING (id_origen)
    WHERE id_origen NOT IN ('', 'NA')
    UNION
    SELECT a.id_accidente, b.id_accidente FROM accidents a JOIN accidents b USING (happened_at, latitude, longitude)
), reached (id_accidente, other) AS (
    SELECT id_accidente, id_accidente FROM accidents
    UNION
    SELECT id_accidente, there FROM reached JOIN links ON here = other
)
SELECT id_accidente, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id_accidente
