WITH accidents AS ${timed_accidents}, candidates AS (
    SELECT
        id_accidente,
        w.lat_r AS weather_lat,
        w.lon_r AS weather_lon,
        round(((w.lat_r - a.lat_r) ** 2 + (w.lon_r - a.lon_r) ** 2) * 10000)::INTEGER AS steps_squared,
        precipitation, weather_code, temperature_2m
    FROM accidents a JOIN ${unique_weather_hours} w USING (fecha, hora)
    WHERE abs(w.lat_r - a.lat_r) < 0.035 AND abs(w.lon_r - a.lon_r) < 0.035
    QUALIFY row_number() OVER (PARTITION BY id_accidente ORDER BY steps_squared, weather_lat, weather_lon) = 1
)
SELECT id_accidente, candidates.* EXCLUDE (id_accidente) FROM accidents LEFT JOIN candidates USING (id_accidente)
