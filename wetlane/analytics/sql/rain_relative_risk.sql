WITH exposure AS (
    SELECT lat_r, lon_r, fecha, count(*) FILTER (precipitation > 0) AS w, count(*) FILTER (precipitation <= 0) AS d
    FROM ${unique_weather_hours}
    GROUP BY ALL
), cases AS (
    SELECT
        tipo_acidente, lat_r, lon_r, fecha,
        count(*) FILTER (precipitation > 0) AS a,
        count(*) FILTER (precipitation <= 0) AS b
    FROM ${accidents_with_weather}
    WHERE precipitation IS NOT NULL
    GROUP BY ALL
)
SELECT
    tipo_acidente,
    sum(a)::BIGINT AS wet_accidents,
    sum(b)::BIGINT AS dry_accidents,
    count(*) FILTER (w > 0 AND d > 0) AS n_strata,
    sum(a * d / (w + d)) / nullif(sum(b * w / (w + d)), 0) AS rate_ratio
FROM cases JOIN exposure USING (lat_r, lon_r, fecha)
GROUP BY ALL
