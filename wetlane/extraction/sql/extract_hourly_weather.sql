WITH locations AS (
    SELECT try_cast(d.body AS JSON) AS location
    FROM ${pending_places} p
    JOIN ${batch_outcomes} USING (fecha, batch_no)
    JOIN archive_days d ON d.fecha = p.fecha AND d.latitude = p.lat::DOUBLE AND d.longitude = p.lon::DOUBLE
    WHERE ok
)
SELECT * EXCLUDE (hour_no) FROM ${hours_of_locations}
