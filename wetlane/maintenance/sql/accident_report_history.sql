WITH reports AS (
    SELECT id, update_id, received_at, [*COLUMNS(* EXCLUDE (update_id, received_at))] AS report
    FROM accident_updates
    WHERE id NOT IN ('', 'NA')
), versions AS (
    SELECT
        *,
        lag(report) OVER (PARTITION BY id ORDER BY received_at, update_id) AS previous,
        (SELECT json_keys(to_json(u))[3:] FROM accident_updates u LIMIT 1) AS names
    FROM reports
    QUALIFY report IS DISTINCT FROM previous
)
SELECT
    id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    update_id,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to,
    [names[i] FOR i IN range(1, 31) IF previous IS NOT NULL AND report[i] IS DISTINCT FROM previous[i]]
        AS changed_columns
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY received_at, update_id)
