SELECT
    coalesce(standard, 'Desconocido') AS weather_desc,
    is_day,
    count(DISTINCT (lat_r, lon_r, fecha, hora)) AS n_hours,
    count(id_accidente) AS accidents,
    coalesce(sum(mortos), 0)::BIGINT AS mortos,
    1000 * accidents / n_hours AS accidents_per_1000_hours
FROM ${unique_weather_hours}
LEFT JOIN ${weather_code_labels} USING (weather_code)
LEFT JOIN ${timed_accidents} USING (lat_r, lon_r, fecha, hora)
GROUP BY weather_desc, is_day
