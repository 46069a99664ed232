SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS n_calls,
    count(*) FILTER (http_status = 200) AS n_answered,
    count(*) FILTER (http_status = 429) AS n_throttled,
    count(*) FILTER (http_status IS NULL) AS n_timeout,
    n_calls - n_answered - n_throttled - n_timeout AS n_refused,
    count(*) FILTER (attempt > 1) AS n_retries,
    100 * n_throttled / n_calls AS throttled_pct
FROM (SELECT DISTINCT request_id, attempt, sent_at, http_status FROM hourly_replies)
GROUP BY hour_start
