WITH counts AS (
    SELECT lat_r, lon_r, fecha, hora, count(*) AS n FROM ${timed_accidents} GROUP BY ALL
), wet AS (
    SELECT
        *,
        fecha + to_hours(hora) AS moment,
        lag(moment) OVER (PARTITION BY lat_r, lon_r ORDER BY moment) IS DISTINCT FROM moment - INTERVAL 1 HOUR AS opens
    FROM ${unique_weather_hours} LEFT JOIN counts USING (lat_r, lon_r, fecha, hora)
    WHERE precipitation > 0
)
SELECT
    lat_r, lon_r, started_at,
    count(*)::INTEGER AS n_hours,
    sum(precipitation) AS total_precipitation,
    max(precipitation) AS peak_precipitation,
    coalesce(sum(n), 0)::BIGINT AS accidents,
    coalesce(sum(n) FILTER (opens), 0)::BIGINT AS first_hour_accidents
FROM (SELECT *, max(moment) FILTER (opens) OVER (PARTITION BY lat_r, lon_r ORDER BY moment) AS started_at FROM wet)
GROUP BY ALL
