WITH passing AS (
    SELECT filter_id, m.*
    FROM dashboard_filters f
    JOIN ${build_accident_mart} m
        ON (f.uf IS NULL OR f.uf = m.uf)
        AND (date_from IS NULL OR data_inversa >= date_from)
        AND (date_to IS NULL OR data_inversa <= date_to)
    WHERE last_n IS NULL OR as_of IS NULL OR CASE last_unit
        WHEN 'day' THEN as_of - data_inversa BETWEEN 1 AND last_n
        WHEN 'week' THEN date_diff('day', date_trunc('week', data_inversa), date_trunc('week', as_of)) / 7
            BETWEEN 1 AND last_n
        WHEN 'month' THEN date_diff('month', data_inversa, as_of) BETWEEN 1 AND last_n
        WHEN 'year' THEN year(as_of) - year(data_inversa) BETWEEN 1 AND last_n
        ELSE true
    END
)
SELECT * FROM ${panels_of_rows}
