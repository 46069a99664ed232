WITH stored AS ${unique_weather_hours}, locations AS ${reply_locations}, refetched AS (
    SELECT
        request_lat AS lat_r,
        request_lon AS lon_r,
        try_strptime("timestamp", '%Y-%m-%dT%H:%M')::DATE AS fecha,
        hour(try_strptime("timestamp", '%Y-%m-%dT%H:%M'))::INTEGER AS hora,
        * EXCLUDE (fecha) REPLACE (request_lat::VARCHAR AS latitude, request_lon::VARCHAR AS longitude)
    FROM ${hours_of_locations}
), winners AS (
    SELECT * FROM refetched
    QUALIFY row_number() OVER (
        PARTITION BY lat_r, lon_r, fecha, hora ORDER BY sent_at DESC, reply_id DESC, location_no DESC, hour_no DESC
    ) = 1
), typed AS (WITH clima_raw AS (FROM winners SELECT COLUMNS(lambda name: name NOT IN (
    'lat_r', 'lon_r', 'fecha', 'hora', 'reply_id', 'sent_at', 'location_no', 'hour_no', 'request_lat', 'request_lon'
))) FROM ${unique_weather_hours})
SELECT typed.* EXCLUDE (n_rows, n_versions), reply_id FROM typed JOIN winners USING (lat_r, lon_r, fecha, hora)
UNION ALL
SELECT * EXCLUDE (n_rows, n_versions), NULL FROM stored ANTI JOIN winners USING (lat_r, lon_r, fecha, hora)
