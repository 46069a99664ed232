WITH accidents AS (
    SELECT *, floor(km) AS km_from, latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34 AS located
    FROM ${stage_accidents}
), donors AS (
    SELECT uf, br, km_from, count(*) AS n, median(latitude) AS latitude, median(longitude) AS longitude
    FROM accidents
    WHERE located AND uf NOT IN ('', 'NA') AND br NOT IN ('', 'NA')
    GROUP BY ALL
)
SELECT id_accidente, coalesce(n, 0) AS n_donors, donors.latitude, donors.longitude
FROM accidents LEFT JOIN donors USING (uf, br, km_from)
WHERE located IS NOT TRUE
