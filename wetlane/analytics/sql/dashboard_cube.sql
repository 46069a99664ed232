SELECT
    concat_ws(
        ',',
        CASE grouping(uf) WHEN 0 THEN 'uf' END,
        CASE grouping(month) WHEN 0 THEN 'month' END,
        CASE grouping(dia_semana) WHEN 0 THEN 'dia_semana' END,
        CASE grouping(condicao_metereologica) WHEN 0 THEN 'condicao_metereologica' END
    ) AS grouped_by,
    uf, month, dia_semana, condicao_metereologica,
    count(*) AS accidents,
    sum(mortos)::BIGINT AS mortos,
    sum(feridos_leves)::BIGINT AS feridos_leves,
    sum(feridos_graves)::BIGINT AS feridos_graves,
    count(DISTINCT municipio) AS n_towns
FROM (SELECT *, date_trunc('month', data_inversa)::DATE AS month FROM ${stage_accidents})
GROUP BY CUBE (uf, month, dia_semana, condicao_metereologica)
