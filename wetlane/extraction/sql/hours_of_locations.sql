-- The raw weather rows in the JSON column `location` of a relation `locations`.
WITH series AS (
    SELECT
        * EXCLUDE (location),
        (round((location ->> 'latitude')::DOUBLE * 100)::BIGINT / 100)::VARCHAR AS latitude,
        (round((location ->> 'longitude')::DOUBLE * 100)::BIGINT / 100)::VARCHAR AS longitude,
        location ->> '$.hourly.time[*]' AS times,
        json_extract_string(location, [
            '$.hourly.precipitation', '$.hourly.weather_code', '$.hourly.temperature_2m',
            '$.hourly.relative_humidity_2m', '$.hourly.dew_point_2m', '$.hourly.cloud_cover_low',
            '$.hourly.wind_speed_10m', '$.hourly.wind_gusts_10m', '$.hourly.shortwave_radiation', '$.hourly.is_day'
        ]) AS arrays
    FROM locations
), hours AS (
    SELECT *, [coalesce(measure::JSON ->> (hour_no - 1), '') FOR measure IN arrays] AS m
    FROM (SELECT *, generate_subscripts(times, 1) AS hour_no FROM series)
)
SELECT
    * EXCLUDE (times, arrays, m),
    times[hour_no] AS "timestamp",
    m[1] AS precipitation, m[2] AS weather_code, m[3] AS temperature_2m, m[4] AS relative_humidity_2m,
    m[5] AS dew_point_2m, m[6] AS cloud_cover_low, m[7] AS wind_speed_10m, m[8] AS wind_gusts_10m,
    m[9] AS shortwave_radiation, m[10] AS is_day
FROM hours
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
