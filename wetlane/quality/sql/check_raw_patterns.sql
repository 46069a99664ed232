SELECT
    table_name AS model,
    column_name,
    'matches' AS check_name,
    count(*) FILTER (NOT regexp_full_match(value, pattern)) AS failures,
    failures = 0 AS passed
FROM ${raw_values}
JOIN (VALUES
    ('data_inversa', '\d{4}-\d\d-\d\d'), ('horario', '\d\d:\d\d:\d\d'), ('timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d')
) AS patterns (column_name, pattern) USING (column_name)
GROUP BY table_name, column_name
