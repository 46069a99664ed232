WITH gaps AS (
    SELECT *, happened_at - lag(happened_at) OVER (PARTITION BY uf, municipio ORDER BY happened_at) AS gap
    FROM ${timed_accidents}
    WHERE happened_at IS NOT NULL AND uf IS NOT NULL AND municipio IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1 HOUR) OVER (PARTITION BY uf, municipio ORDER BY happened_at) AS burst
    FROM gaps
)
SELECT
    uf, municipio,
    min(happened_at) AS started_at,
    max(happened_at) AS ended_at,
    count(*) AS accidents,
    coalesce(sum(mortos), 0)::BIGINT AS mortos
FROM numbered
GROUP BY uf, municipio, burst
HAVING count(*) >= 2
