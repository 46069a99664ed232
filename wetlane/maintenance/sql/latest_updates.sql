SELECT * EXCLUDE (update_id, received_at), update_id
FROM accident_updates
WHERE id NOT IN ('', 'NA')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1
