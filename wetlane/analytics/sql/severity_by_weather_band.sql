SELECT
    measure,
    floor(value / width) * width AS band_from,
    count(*) AS accidents,
    coalesce(sum(mortos), 0)::BIGINT AS mortos,
    coalesce(sum(feridos), 0)::BIGINT AS feridos,
    avg(coalesce(mortos, 0)) AS deaths_per_accident,
    avg(coalesce(feridos, 0)) AS injured_per_accident
FROM (
    SELECT
        mortos, feridos,
        unnest(['precipitation', 'wind_gusts_10m', 'cloud_cover_low', 'shortwave_radiation', 'temperature_2m'])
            AS measure,
        unnest([precipitation, wind_gusts_10m, cloud_cover_low, shortwave_radiation, temperature_2m]) AS value,
        unnest([2.5, 10, 20, 200, 5]) AS width
    FROM ${accidents_with_weather}
)
WHERE value IS NOT NULL
GROUP BY ALL
