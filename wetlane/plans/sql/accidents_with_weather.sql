SELECT
    * EXCLUDE (standard, wordy),
    n_rows IS NOT NULL AS has_weather,
    CASE WHEN n_rows IS NOT NULL THEN coalesce(standard, 'Desconocido') END AS weather_desc
FROM ${timed_accidents}
LEFT JOIN ${unique_weather_hours} USING (lat_r, lon_r, fecha, hora)
LEFT JOIN ${weather_code_labels} USING (weather_code)
