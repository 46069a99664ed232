SELECT
    table_name,
    column_name,
    coalesce(max(n) FILTER (value IS NULL), 0) AS n_null,
    coalesce(max(n) FILTER (value = ''), 0) AS n_empty,
    coalesce(max(n) FILTER (value = 'NA'), 0) AS n_na,
    count(value) AS n_distinct,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT *, count(*) AS n FROM ${raw_values} GROUP BY ALL)
GROUP BY table_name, column_name
