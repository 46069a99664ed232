WITH accidents AS ${stage_accidents}, weather AS ${stage_weather}, mart AS ${build_accident_mart}
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_accidentes', 'id_accidente', 'not_null', (SELECT count(*) FROM accidents WHERE id_accidente IS NULL)),
    ('stg_accidentes', 'uf', 'not_null', (SELECT count(*) FROM accidents WHERE uf IS NULL)),
    ('stg_accidentes', 'data_inversa', 'not_null', (SELECT count(*) FROM accidents WHERE data_inversa IS NULL)),
    ('stg_accidentes', 'id_accidente', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM accidents GROUP BY id_accidente HAVING count(*) > 1))),
    ('stg_accidentes', 'data_inversa', 'between', (SELECT count(*) FROM accidents WHERE year(data_inversa) <> 2026)),
    ('stg_accidentes', 'mortos', 'between', (SELECT count(*) FROM accidents WHERE mortos NOT BETWEEN 0 AND 100)),
    ('stg_accidentes', 'latitude', 'between', (SELECT count(*) FROM accidents WHERE latitude NOT BETWEEN -34 AND 6)),
    ('stg_accidentes', 'municipio', 'distinct_ratio',
        (SELECT (200 * count(DISTINCT municipio) < count(municipio))::BIGINT FROM accidents)),
    ('stg_clima', 'lat_r', 'not_null', (SELECT count(*) FROM weather WHERE lat_r IS NULL)),
    ('stg_clima', 'lon_r', 'not_null', (SELECT count(*) FROM weather WHERE lon_r IS NULL)),
    ('stg_clima', 'timestamp_utc', 'not_null', (SELECT count(*) FROM weather WHERE timestamp_utc IS NULL)),
    ('obt_accidentes', 'id_accidente', 'not_null', (SELECT count(*) FROM mart WHERE id_accidente IS NULL)),
    ('obt_accidentes', 'uf', 'not_null', (SELECT count(*) FROM mart WHERE uf IS NULL)),
    ('obt_accidentes', 'data_inversa', 'not_null', (SELECT count(*) FROM mart WHERE data_inversa IS NULL)),
    ('obt_accidentes', 'id_accidente', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY id_accidente HAVING count(*) > 1)))
) AS checks (model, column_name, check_name, failures)
