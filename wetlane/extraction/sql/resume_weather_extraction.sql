SELECT fecha, status, false AS is_new, NULL::BIGINT AS n_batches, NULL::BIGINT AS n_failed FROM ${settled_dates}
UNION ALL
SELECT fecha, CASE WHEN bool_and(ok) THEN 'complete' ELSE 'failed' END, true, count(*), count(*) FILTER (NOT ok)
FROM ${batch_outcomes}
GROUP BY fecha
