WITH winners AS ${latest_updates}
SELECT *, NULL::BIGINT AS update_id FROM accidentes_raw ANTI JOIN winners USING (id)
UNION ALL
SELECT * FROM winners
