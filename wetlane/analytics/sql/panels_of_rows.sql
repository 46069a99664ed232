-- The five panels for each `filter_id` of a relation `passing` of mart rows.
WITH labelled AS (
    SELECT
        *,
        unnest([1, 2, 3, 4, 5]) AS panel,
        unnest([causa_acidente, dia_semana, dia_semana, condicao_metereologica, condicao_metereologica]) AS label
    FROM passing
), shown AS (
    SELECT
        filter_id, panel, label,
        count(*) AS accidents,
        sum(mortos) FILTER (panel IN (3, 5))::BIGINT AS mortos,
        sum(feridos_leves) FILTER (panel = 5)::BIGINT AS feridos_leves,
        sum(feridos_graves) FILTER (panel = 5)::BIGINT AS feridos_graves
    FROM labelled
    GROUP BY filter_id, panel, label
    QUALIFY panel > 1 OR row_number() OVER (PARTITION BY filter_id, panel ORDER BY count(*) DESC, label) <= 5
)
SELECT
    filter_id, panel, label, accidents,
    CASE WHEN panel IN (1, 4) THEN 100 * accidents / sum(accidents) OVER (PARTITION BY filter_id, panel) END
        AS share_pct,
    mortos, feridos_leves, feridos_graves
FROM shown
