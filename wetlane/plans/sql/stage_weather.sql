SELECT
    lat_r, lon_r, timestamp_utc, fecha, hora, weather_code, coalesce(standard, 'Desconocido') AS weather_desc,
    precipitation, temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover_low,
    wind_speed_10m, wind_gusts_10m, shortwave_radiation, is_day
FROM ${typed_weather_rows} LEFT JOIN ${weather_code_labels} USING (weather_code)
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY version) = 1
