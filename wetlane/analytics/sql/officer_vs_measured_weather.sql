SELECT
    condicao_metereologica, weather_desc,
    count(*) AS accidents,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY condicao_metereologica) AS reported_pct,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY weather_desc) AS measured_pct,
    avg(precipitation) AS mean_precipitation
FROM ${accidents_with_weather}
WHERE has_weather
GROUP BY condicao_metereologica, weather_desc
