-- Every raw weather row, typed. Of several rows, the one with the smallest `version` is kept.
WITH labelled AS (
    SELECT
        *,
        [latitude, longitude, "timestamp"] AS spelling,
        dense_rank() OVER (
            ORDER BY precipitation, weather_code, temperature_2m, relative_humidity_2m, dew_point_2m,
                cloud_cover_low, wind_speed_10m, wind_gusts_10m, shortwave_radiation, is_day
        ) AS version
    FROM clima_raw
), numbers AS (
    SELECT
        spelling,
        version,
        try_strptime(regexp_extract("timestamp", '^ *(\d{4}-\d\d-\d\dT\d\d:\d\d) *$', 1), '%Y-%m-%dT%H:%M') AS moment,
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS(* EXCLUDE (spelling, version, "timestamp")), '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE), 'inf'), '-inf')
    FROM labelled
)
SELECT
    spelling,
    version,
    round(latitude * 100) / 100 + 0 AS lat_r,
    round(longitude * 100) / 100 + 0 AS lon_r,
    moment AS timestamp_utc,
    moment::DATE AS fecha,
    hour(moment)::INTEGER AS hora,
    precipitation,
    try_cast(round(weather_code) AS INTEGER) AS weather_code,
    temperature_2m, relative_humidity_2m, dew_point_2m,
    try_cast(round(cloud_cover_low) AS INTEGER) AS cloud_cover_low,
    wind_speed_10m, wind_gusts_10m, shortwave_radiation,
    try_cast(round(is_day) AS INTEGER) = 1 AS is_day
FROM numbers
