WITH pairs AS (
    SELECT
        fecha, request_lat, request_lon,
        round((location ->> 'latitude')::DOUBLE * 100) / 100 + 0 AS reply_lat,
        round((location ->> 'longitude')::DOUBLE * 100) / 100 + 0 AS reply_lon
    FROM ${reply_locations}
)
SELECT
    request_lat, request_lon, reply_lat, reply_lon,
    round((reply_lat - request_lat) * 100)::BIGINT AS lat_steps,
    round((reply_lon - request_lon) * 100)::BIGINT AS lon_steps,
    count(*) AS n_answers,
    count(DISTINCT fecha) AS n_dates
FROM pairs
WHERE request_lat + request_lon + reply_lat + reply_lon IS NOT NULL
GROUP BY ALL
