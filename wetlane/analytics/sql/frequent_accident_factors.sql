-- Lists every subset of every accident's factors by a bit mask.
WITH baskets AS (
    SELECT
        coalesce(mortos > 0, false) AS fatal,
        list_sort(list_distinct(list_concat(
            [
                'causa_acidente=' || causa_acidente, 'tipo_acidente=' || tipo_acidente, 'fase_dia=' || fase_dia,
                'tipo_pista=' || tipo_pista, 'uso_solo=' || uso_solo, 'weather_desc=' || weather_desc
            ],
            ['layout=' || nullif(trim(p, ' '), '') FOR p IN string_split(tracado_via, ';')]
        ))) AS items
    FROM ${accidents_with_weather}
), subsets AS (
    SELECT fatal, [items[i + 1] FOR i IN range(len(items)) IF (mask >> i) & 1 = 1] AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM baskets)
)
SELECT
    array_to_string(chosen, '|') AS factors,
    len(chosen)::INTEGER AS n_factors,
    count(*) AS accidents,
    count(*) FILTER (fatal) AS fatal_accidents,
    avg(fatal::INTEGER) / (SELECT nullif(avg(fatal::INTEGER), 0) FROM baskets) AS fatal_lift
FROM subsets
GROUP BY chosen
HAVING 100 * count(*) >= (SELECT count(*) FROM baskets)
