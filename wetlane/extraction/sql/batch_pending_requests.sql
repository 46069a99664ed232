SELECT
    fecha,
    batch_no,
    count(*)::INTEGER AS n_coords,
    'latitude=' || string_agg(lat::DOUBLE::VARCHAR, ',' ORDER BY position)
        || '&longitude=' || string_agg(lon::DOUBLE::VARCHAR, ',' ORDER BY position)
        || '&start_date=' || fecha || '&end_date=' || fecha
        || '&hourly=precipitation,weather_code,temperature_2m,relative_humidity_2m,dew_point_2m,'
        || 'cloud_cover_low,wind_speed_10m,wind_gusts_10m,shortwave_radiation,is_day'
        || '&timezone=America%2FSao_Paulo' AS query
FROM ${pending_places}
GROUP BY fecha, batch_no
