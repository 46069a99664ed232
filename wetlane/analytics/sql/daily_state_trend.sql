WITH days AS (
    SELECT uf, data_inversa, count(*) AS accidents, coalesce(sum(mortos), 0)::BIGINT AS mortos
    FROM ${stage_accidents}
    GROUP BY ALL
)
SELECT
    d.*,
    sum(e.accidents) FILTER (d.data_inversa - e.data_inversa < 7)::BIGINT AS accidents_7d,
    coalesce(sum(e.accidents) FILTER (d.data_inversa - e.data_inversa BETWEEN 7 AND 13), 0)::BIGINT AS previous_7d,
    100 * (accidents_7d - previous_7d) / nullif(previous_7d, 0) AS change_pct,
    sum(e.mortos) FILTER (year(d.data_inversa) = year(e.data_inversa))::BIGINT AS mortos_ytd
FROM days d JOIN days e ON d.uf IS NOT DISTINCT FROM e.uf AND e.data_inversa <= d.data_inversa
GROUP BY d.uf, d.data_inversa, d.accidents, d.mortos
