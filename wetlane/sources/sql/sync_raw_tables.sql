SELECT
    table_name,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = '') AS n_empty,
    coalesce(sum(length(value)), 0)::BIGINT AS n_chars
FROM ${raw_values}
GROUP BY ALL
