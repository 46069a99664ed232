WITH verdicts AS (
    SELECT
        regional,
        unnest(['injured', 'people', 'severity']) AS rule,
        unnest([
            feridos = feridos_leves::BIGINT + feridos_graves,
            pessoas = mortos::BIGINT + feridos + ilesos + ignorados,
            CASE
                WHEN mortos IS NULL OR feridos IS NULL THEN NULL
                WHEN mortos > 0 THEN classificacao_acidente = 'Com Mortos'
                WHEN feridos > 0 THEN classificacao_acidente = 'Com Vítimas'
                ELSE classificacao_acidente = 'Sem Vítimas'
            END
        ]) AS kept
    FROM ${stage_accidents}
)
SELECT
    regional,
    rule,
    count(*) FILTER (kept) AS n_passed,
    count(*) FILTER (NOT kept) AS n_failed,
    count(*) FILTER (kept IS NULL) AS n_unknown,
    100 * n_failed / nullif(count(kept), 0) AS failed_pct
FROM verdicts
GROUP BY regional, rule
