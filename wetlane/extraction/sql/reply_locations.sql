WITH lists AS (
    SELECT *, CASE json_type(reply) WHEN 'ARRAY' THEN reply -> '$[*]' WHEN 'OBJECT' THEN [reply] END AS objects
    FROM (SELECT *, try_cast(body AS JSON) AS reply FROM hourly_replies WHERE http_status = 200)
)
SELECT
    reply_id, fecha, sent_at, location_no, location,
    round(latitudes[location_no] * 100) / 100 + 0 AS request_lat,
    round(longitudes[location_no] * 100) / 100 + 0 AS request_lon
FROM (SELECT *, unnest(objects) AS location, generate_subscripts(objects, 1) AS location_no FROM lists)
