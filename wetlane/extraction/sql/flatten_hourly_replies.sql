WITH locations AS (SELECT reply_id, location FROM ${reply_locations})
SELECT * EXCLUDE (hour_no) FROM ${hours_of_locations}
