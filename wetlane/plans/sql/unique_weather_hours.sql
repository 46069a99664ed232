SELECT
    * EXCLUDE (spelling, version, timestamp_utc),
    count(*) OVER same_hour AS n_rows,
    count(DISTINCT version) OVER same_hour AS n_versions
FROM ${typed_weather_rows}
WHERE lat_r IS NOT NULL AND lon_r IS NOT NULL AND fecha IS NOT NULL
WINDOW same_hour AS (PARTITION BY lat_r, lon_r, fecha, hora)
QUALIFY row_number() OVER (PARTITION BY lat_r, lon_r, fecha, hora ORDER BY version) = 1
