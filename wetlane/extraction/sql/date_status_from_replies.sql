WITH requests AS (
    SELECT
        fecha,
        count(DISTINCT attempt) AS n_calls,
        CASE
            WHEN bool_or(http_status = 200 AND json_type(try_cast(body AS JSON)) IN ('OBJECT', 'ARRAY')) THEN 'ok'
            WHEN bool_or(http_status IS DISTINCT FROM 429 OR attempt >= 5) THEN 'failed'
            ELSE 'open'
        END AS state
    FROM hourly_replies
    GROUP BY fecha, request_id
)
SELECT
    fecha,
    CASE WHEN bool_or(state = 'open') THEN 'pending' WHEN bool_or(state = 'failed') THEN 'failed' ELSE 'complete' END
        AS status,
    count(*) FILTER (state = 'ok') AS n_ok,
    count(*) FILTER (state = 'failed') AS n_failed,
    count(*) FILTER (state = 'open') AS n_open,
    sum(n_calls)::BIGINT AS n_calls
FROM requests
GROUP BY fecha
