SELECT button_name, device_id, count(*)::BIGINT AS presses
FROM button WHERE field_count >= 6
GROUP BY button_name, device_id
