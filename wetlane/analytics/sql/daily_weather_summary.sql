WITH hours AS (
    SELECT *, count(weather_code) OVER (PARTITION BY lat_r, lon_r, fecha, weather_code) AS code_hours
    FROM ${unique_weather_hours}
), days AS (
    SELECT
        lat_r, lon_r, fecha,
        list(hora) AS held,
        sum(precipitation) AS precipitation,
        count(*) FILTER (precipitation > 0)::INTEGER AS wet_hours,
        min(temperature_2m) AS min_temperature,
        avg(temperature_2m) AS mean_temperature,
        max(temperature_2m) AS max_temperature,
        max(wind_gusts_10m) AS max_gust,
        first(weather_code ORDER BY code_hours DESC, weather_code DESC) AS main_code
    FROM hours
    GROUP BY ALL
)
SELECT
    lat_r, lon_r, fecha,
    [h::INTEGER FOR h IN range(24) IF NOT list_contains(held, h)] AS missing_hours,
    * EXCLUDE (lat_r, lon_r, fecha, held)
FROM days
