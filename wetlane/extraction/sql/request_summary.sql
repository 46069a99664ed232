SELECT
    fecha,
    count(*) AS n_dates,
    coalesce(sum(n), 0)::BIGINT AS n_coords,
    coalesce(sum(ceil(n / 100)), 0)::BIGINT AS n_requests
FROM (SELECT fecha, count(*) AS n FROM ${plan_weather_requests} GROUP BY fecha)
GROUP BY ROLLUP (fecha)
