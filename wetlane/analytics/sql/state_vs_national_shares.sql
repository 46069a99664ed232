SELECT
    uf, dimension, label,
    count(*) AS accidents,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY uf, dimension) AS state_pct,
    100 * sum(count(*)) OVER (PARTITION BY dimension, label) / (SELECT count(*) FROM accidentes_raw) AS national_pct,
    state_pct / (100 * sum(count(*)) OVER (PARTITION BY dimension, label) / sum(count(*)) OVER (PARTITION BY dimension))
        AS ratio
FROM (
    SELECT
        uf,
        unnest(['causa_acidente', 'condicao_metereologica']) AS dimension,
        unnest([causa_acidente, condicao_metereologica]) AS label
    FROM accidentes_raw
)
GROUP BY uf, dimension, label
