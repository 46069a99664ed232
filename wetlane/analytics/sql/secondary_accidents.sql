WITH accidents AS (SELECT * FROM ${timed_accidents} WHERE uf NOT IN ('', 'NA') AND br NOT IN ('', 'NA'))
SELECT
    a.id_accidente,
    p.id_accidente AS previous_id,
    date_diff('second', p.happened_at, a.happened_at) AS gap_seconds,
    abs(a.km - p.km)::DECIMAL(10, 3) AS gap_km
FROM accidents a JOIN accidents p USING (uf, br)
WHERE abs(a.km - p.km) <= 2 AND date_diff('second', p.happened_at, a.happened_at) BETWEEN 1 AND 7200
QUALIFY row_number() OVER (PARTITION BY a.id_accidente ORDER BY p.happened_at DESC, p.id_accidente) = 1
