SELECT
    id_accidente, id_origen, data_inversa, horario, uf, happened_at,
    precipitation AS clima_precipitation,
    weather_code AS clima_weather_code,
    weather_desc AS clima_weather_desc,
    COLUMNS('^(.*_2m|cloud_cover_low|.*_10m|shortwave_radiation|is_day)$') AS "clima_\1",
    has_weather AS clima_join_match
FROM ${accidents_with_weather}
