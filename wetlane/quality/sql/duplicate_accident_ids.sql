SELECT
    id,
    count(*) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM accidentes_raw) versions WHERE versions.id = r.id) AS n_versions,
    min(a.data_inversa) AS first_date,
    max(a.data_inversa) AS last_date
FROM ${numbered_raw_accidents} r JOIN ${stage_accidents} a USING (id_accidente)
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
