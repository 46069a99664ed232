SELECT
    fecha, lat_r, lon_r, status,
    count(*) AS accidents,
    list(DISTINCT hora ORDER BY hora) AS hours_needed,
    coalesce(max(n_hours_held), 0) AS n_hours_held
FROM ${accident_weather_status}
WHERE NOT has_weather AND lat_r IS NOT NULL AND lon_r IS NOT NULL AND happened_at IS NOT NULL AND status IS NOT NULL
GROUP BY fecha, lat_r, lon_r, status
