WITH scoped AS (
    SELECT unnest(['state', 'national']) AS scope, unnest([uf, NULL]) AS uf, causa_acidente FROM ${stage_accidents}
), ranked AS (
    SELECT
        scope, uf,
        row_number() OVER (PARTITION BY scope, uf ORDER BY count(*) DESC, causa_acidente)::INTEGER AS rank,
        causa_acidente,
        count(*) AS accidents,
        sum(count(*)) OVER (PARTITION BY scope, uf) AS total
    FROM scoped
    GROUP BY scope, uf, causa_acidente
)
SELECT
    * EXCLUDE (total),
    100 * accidents / sum(accidents) OVER (PARTITION BY scope, uf) AS share_top_pct,
    100 * accidents / total AS share_all_pct
FROM ranked
WHERE rank <= 5
