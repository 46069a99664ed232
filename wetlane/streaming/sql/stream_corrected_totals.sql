WITH accidentes_raw AS ${latest_updates}
SELECT
    uf, data_inversa,
    count(*) AS accidents,
    coalesce(sum(mortos), 0)::BIGINT AS mortos,
    coalesce(sum(feridos), 0)::BIGINT AS feridos
FROM ${stage_accidents}
GROUP BY ALL
