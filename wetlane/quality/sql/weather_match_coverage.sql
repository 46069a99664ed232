WITH outcomes AS (
    SELECT
        uf,
        CASE
            WHEN has_weather THEN 'matched'
            WHEN lat_r IS NULL OR lon_r IS NULL THEN 'no_place'
            WHEN happened_at IS NULL THEN 'no_time'
            WHEN status IS NULL THEN 'date_pending'
            WHEN status = 'failed' THEN 'date_failed'
            WHEN n_hours_held > 0 THEN 'hour_missing'
            ELSE 'cell_missing'
        END AS outcome
    FROM ${accident_weather_status}
)
SELECT uf, outcome, count(*) AS accidents, 100 * count(*) / sum(count(*)) OVER (PARTITION BY uf) AS state_pct
FROM outcomes
GROUP BY uf, outcome
