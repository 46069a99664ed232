SELECT uf, br, period_start, count(*) AS accidents, coalesce(sum(mortos), 0)::BIGINT AS mortos
FROM (SELECT *, date_trunc('hour', happened_at) - to_hours(unnest([0, 1, 2])) AS period_start FROM ${timed_accidents})
WHERE period_start IS NOT NULL AND uf NOT IN ('', 'NA') AND br NOT IN ('', 'NA')
GROUP BY ALL
HAVING count(*) >= 3
