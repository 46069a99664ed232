-- The update's number travels through staging in place of the report's id.
WITH enriched AS (
    WITH accidentes_raw AS (SELECT * REPLACE (update_id::VARCHAR AS id) FROM accident_updates)
    FROM ${accidents_with_mart_weather}
)
SELECT
    update_id, id AS id_origen, e.data_inversa, e.horario, e.uf,
    floor(date_diff('microsecond', happened_at, received_at) / 1e6)::BIGINT AS delay_seconds,
    COLUMNS('^clima_')
FROM accident_updates JOIN enriched e ON e.id_origen = update_id::VARCHAR
