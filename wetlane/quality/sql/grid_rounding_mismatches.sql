SELECT r.latitude AS request_lat, r.longitude AS request_lon, lat_r, lon_r, count(*) AS accidents
FROM ${requested_coordinates} r JOIN ${stage_accidents} USING (id_accidente)
WHERE abs(r.latitude - lat_r) + abs(r.longitude - lon_r) > 0.005
GROUP BY ALL
