WITH held AS (SELECT lat_r, lon_r, fecha, count(*)::INTEGER AS n_hours_held FROM ${unique_weather_hours} GROUP BY ALL)
SELECT a.*, n_hours_held, status
FROM ${accidents_with_weather} a
LEFT JOIN held USING (lat_r, lon_r, fecha)
LEFT JOIN ${settled_dates} settled ON settled.fecha = a.fecha::VARCHAR
