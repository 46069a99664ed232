WITH accidents AS ${timed_accidents}, readings AS (
    SELECT id_accidente, measure, value, date_diff('second', happened_at, w.fecha + to_hours(w.hora)) AS ahead
    FROM accidents
    JOIN (
        FROM ${unique_weather_hours}
        UNPIVOT (value FOR measure IN (temperature_2m, relative_humidity_2m, wind_speed_10m))
    ) w USING (lat_r, lon_r)
    WHERE abs(ahead) <= 10800
), sides AS (
    SELECT
        id_accidente, measure,
        max(ahead) FILTER (ahead <= 0) AS t0, arg_max(value, ahead) FILTER (ahead <= 0) AS v0,
        min(ahead) FILTER (ahead > 0) AS t1, arg_min(value, ahead) FILTER (ahead > 0) AS v1,
        coalesce((v0 * t1 - v1 * t0) / (t1 - t0), v0, v1) AS estimate
    FROM readings
    GROUP BY id_accidente, measure
)
SELECT
    id_accidente,
    max(estimate) FILTER (measure = 'temperature_2m') AS temperature_2m,
    max(estimate) FILTER (measure = 'relative_humidity_2m') AS relative_humidity_2m,
    max(estimate) FILTER (measure = 'wind_speed_10m') AS wind_speed_10m
FROM accidents LEFT JOIN sides USING (id_accidente)
GROUP BY id_accidente
