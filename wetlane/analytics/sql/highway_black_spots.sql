WITH segments AS (
    SELECT
        uf, br,
        floor(km)::INTEGER AS km_from,
        count(*) AS accidents,
        coalesce(sum(mortos), 0)::BIGINT AS mortos,
        coalesce(sum(feridos), 0)::BIGINT AS feridos,
        count(*) FILTER (precipitation > 0) AS wet_accidents
    FROM ${accidents_with_weather}
    WHERE km IS NOT NULL AND uf NOT IN ('', 'NA') AND br NOT IN ('', 'NA')
    GROUP BY ALL
)
SELECT
    uf, br,
    row_number() OVER (PARTITION BY uf, br ORDER BY mortos DESC, accidents DESC, km_from)::INTEGER AS rank,
    km_from, accidents, mortos, feridos, wet_accidents,
    100 * accidents / sum(accidents) OVER (PARTITION BY uf, br) AS highway_pct
FROM segments
QUALIFY rank <= 3
