SELECT
    a.* EXCLUDE (lat_r, lon_r, regional, delegacia, uop),
    w.precipitation AS clima_precipitation,
    w.weather_code AS clima_weather_code,
    w.weather_desc AS clima_weather_desc,
    w.temperature_2m AS clima_temperature_2m,
    w.relative_humidity_2m AS clima_relative_humidity_2m,
    w.dew_point_2m AS clima_dew_point_2m,
    w.cloud_cover_low AS clima_cloud_cover_low,
    w.wind_speed_10m AS clima_wind_speed_10m,
    w.wind_gusts_10m AS clima_wind_gusts_10m,
    w.shortwave_radiation AS clima_shortwave_radiation,
    w.is_day AS clima_is_day,
    w.lat_r IS NOT NULL AS clima_join_match
FROM ${stage_accidents} a
LEFT JOIN ${stage_weather} w
    ON a.lat_r = w.lat_r AND a.lon_r = w.lon_r
    AND date_trunc('hour', a.data_inversa + a.horario::TIME) = date_trunc('hour', w.timestamp_utc)
