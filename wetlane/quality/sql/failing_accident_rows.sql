SELECT id_accidente, a.id_origen, column_name, check_name, raw_value
FROM ${stage_accidents} a
JOIN ${numbered_raw_accidents} r USING (id_accidente)
JOIN LATERAL (VALUES
    ('uf', 'not_null', r.uf, a.uf IS NULL),
    ('data_inversa', 'not_null', r.data_inversa, a.data_inversa IS NULL),
    ('data_inversa', 'between', r.data_inversa, year(a.data_inversa) <> 2026),
    ('mortos', 'between', r.mortos, a.mortos NOT BETWEEN 0 AND 100),
    ('latitude', 'between', r.latitude, a.latitude NOT BETWEEN -34 AND 6)
) AS checks (column_name, check_name, raw_value, failed) ON failed
