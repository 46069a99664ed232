SELECT
    condicao_metereologica,
    count(*) AS accidents,
    sum(mortos)::BIGINT AS mortos,
    sum(feridos_leves)::BIGINT AS feridos_leves,
    sum(feridos_graves)::BIGINT AS feridos_graves,
    count(*) FILTER (clima_join_match) AS n_matched,
    max(clima_precipitation) AS max_precipitation
FROM ${build_accident_mart}
GROUP BY ALL
