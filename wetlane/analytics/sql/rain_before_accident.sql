WITH accidents AS (
    SELECT * FROM ${timed_accidents} WHERE lat_r IS NOT NULL AND lon_r IS NOT NULL AND happened_at IS NOT NULL
), hours AS (
    SELECT id_accidente, lat_r, lon_r, date_trunc('hour', happened_at) AS own_hour, unnest(range(24)) AS age
    FROM accidents
)
SELECT
    id_accidente,
    count(precipitation)::INTEGER AS n_hours,
    sum(precipitation) FILTER (age < 3) AS rain_3h,
    sum(precipitation) AS rain_24h,
    min(age) FILTER (precipitation > 0)::INTEGER AS hours_since_rain
FROM hours h
LEFT JOIN ${unique_weather_hours} w
    ON h.lat_r = w.lat_r AND h.lon_r = w.lon_r AND own_hour - to_hours(age) = w.fecha + to_hours(w.hora)
GROUP BY id_accidente
