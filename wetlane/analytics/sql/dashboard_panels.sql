WITH passing AS (SELECT 0 AS filter_id, * FROM ${build_accident_mart})
SELECT * EXCLUDE (filter_id) FROM ${panels_of_rows}
