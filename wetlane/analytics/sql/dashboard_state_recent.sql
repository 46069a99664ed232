WITH passing AS (
    SELECT 0 AS filter_id, *
    FROM ${build_accident_mart}
    WHERE uf = 'RJ' AND data_inversa BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
)
SELECT * EXCLUDE (filter_id) FROM ${panels_of_rows}
