SELECT DISTINCT ON (device_id) device_id, power_state, received_at, line_id
FROM power WHERE field_count >= 6
ORDER BY device_id, received_at DESC, line_id DESC
