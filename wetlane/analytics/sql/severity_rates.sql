SELECT
    dimension, label,
    count(*) AS accidents,
    sum(dead)::BIGINT AS mortos,
    sum(dead + injured)::BIGINT AS affected,
    avg(dead) AS deaths_per_accident,
    avg(dead + injured) AS affected_per_accident
FROM (
    SELECT
        unnest(['dia_semana', 'condicao_metereologica']) AS dimension,
        unnest([dia_semana, condicao_metereologica]) AS label,
        coalesce(mortos, 0)::BIGINT AS dead,
        coalesce(feridos, 0) AS injured
    FROM ${stage_accidents}
)
GROUP BY ALL
