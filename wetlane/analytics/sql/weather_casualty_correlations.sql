WITH by_measure AS (
    FROM (SELECT * REPLACE (cloud_cover_low::DOUBLE AS cloud_cover_low) FROM ${accidents_with_weather})
    UNPIVOT INCLUDE NULLS (x FOR measure IN (
        precipitation, temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover_low,
        wind_speed_10m, wind_gusts_10m, shortwave_radiation
    ))
)
SELECT measure, outcome, count(x + y) AS n_pairs, nullif(corr(x, y), 'nan') AS correlation
FROM by_measure UNPIVOT INCLUDE NULLS (y FOR outcome IN (mortos, feridos, veiculos))
GROUP BY ALL
