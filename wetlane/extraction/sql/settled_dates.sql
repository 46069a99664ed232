SELECT fecha, CASE WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'complete' END AS status
FROM fetch_ledger
GROUP BY fecha
