WITH places AS (
    SELECT fecha, coalesce(status, 'pending') AS status
    FROM ${plan_weather_requests} LEFT JOIN ${settled_dates} USING (fecha)
)
SELECT
    status,
    count(DISTINCT fecha) AS n_dates,
    count(fecha) AS n_coords,
    min(fecha)::DATE AS first_date,
    max(fecha)::DATE AS last_date
FROM (VALUES ('complete'), ('failed'), ('pending')) AS statuses (status) LEFT JOIN places USING (status)
GROUP BY status
