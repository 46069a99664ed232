WITH accidents AS (
    SELECT r.data_inversa, r.horario, a.data_inversa AS typed_date, a.horario AS typed_time
    FROM ${numbered_raw_accidents} r JOIN ${stage_accidents} a USING (id_accidente)
), weather AS ${typed_weather_rows}, unread (table_name, column_name, raw_value, shape) AS (
    SELECT 'accidentes_raw', 'data_inversa', data_inversa, '9999-99-99' FROM accidents WHERE typed_date IS NULL
    UNION ALL SELECT 'accidentes_raw', 'horario', horario, '99:99:99' FROM accidents WHERE typed_time IS NULL
    UNION ALL SELECT 'clima_raw', 'latitude', spelling[1], NULL FROM weather WHERE lat_r IS NULL
    UNION ALL SELECT 'clima_raw', 'longitude', spelling[2], NULL FROM weather WHERE lon_r IS NULL
    UNION ALL SELECT 'clima_raw', 'timestamp', spelling[3], '9999-99-99T99:99' FROM weather WHERE fecha IS NULL
)
SELECT
    table_name,
    column_name,
    raw_value,
    CASE WHEN regexp_replace(trim(raw_value, ' '), '[0-9]', '9', 'g') = shape THEN 'impossible' ELSE 'malformed' END
        AS problem,
    count(*) AS n_rows
FROM unread
WHERE raw_value IS NOT NULL
GROUP BY ALL
