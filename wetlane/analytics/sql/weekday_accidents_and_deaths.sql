SELECT
    dia_semana,
    list_position(
        ['segunda-feira', 'terça-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira', 'sábado', 'domingo'], dia_semana
    ) AS weekday_no,
    count(*) AS accidents,
    sum(mortos)::BIGINT AS mortos,
    100 * count(*) / sum(count(*)) OVER () AS accidents_pct,
    100 * sum(mortos) / nullif(sum(sum(mortos)) OVER (), 0) AS mortos_pct
FROM ${stage_accidents}
GROUP BY dia_semana
