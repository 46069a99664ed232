SELECT
    data_inversa, uf, condicao_metereologica,
    count(*) AS accidents,
    sum(mortos)::BIGINT AS mortos,
    sum(feridos_leves)::BIGINT AS feridos_leves,
    sum(feridos_graves)::BIGINT AS feridos_graves
FROM ${stage_accidents}
GROUP BY ALL
