WITH lacking AS (SELECT id_accidente FROM ${build_accident_mart} WHERE NOT clima_join_match),
fetched AS ${extract_hourly_weather}
SELECT id_accidente, data_inversa, COLUMNS('^clima_[^j]')
FROM (WITH clima_raw AS (FROM fetched) FROM ${accidents_with_mart_weather})
SEMI JOIN lacking USING (id_accidente)
WHERE clima_join_match
