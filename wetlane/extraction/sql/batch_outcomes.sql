-- A batch ends with its first attempt that is not throttled.
WITH calls AS (
    SELECT fecha, batch_no, attempt, CASE WHEN f.fecha IS NULL THEN 200 ELSE coalesce(http_status, 0) END AS status
    FROM (SELECT DISTINCT fecha, batch_no, unnest([1, 2, 3, 4, 5]) AS attempt FROM ${pending_places})
    LEFT JOIN service_faults f USING (fecha, batch_no, attempt)
)
SELECT fecha, batch_no, coalesce(arg_min(status, attempt) FILTER (status <> 429) = 200, false) AS ok
FROM calls
GROUP BY fecha, batch_no
