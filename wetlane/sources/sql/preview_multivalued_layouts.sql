SELECT id, tracado_via, count(*) OVER () AS n_multivalued, (SELECT count(*) FROM accidentes_raw) AS n_rows
FROM accidentes_raw
WHERE contains(tracado_via, ';')
ORDER BY id, tracado_via
LIMIT 5
