SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY lat, lon) AS position
FROM (
    SELECT DISTINCT a.data_inversa::VARCHAR AS fecha, r.latitude AS lat, r.longitude AS lon
    FROM ${stage_accidents} a JOIN ${requested_coordinates} r USING (id_accidente)
)
WHERE fecha IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
