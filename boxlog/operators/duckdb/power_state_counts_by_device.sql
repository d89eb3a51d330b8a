SELECT device_id, count(*) FILTER (WHERE power_state = 'ON')::BIGINT AS on_count,
       count(*) FILTER (WHERE power_state = 'OFF')::BIGINT AS off_count
FROM power WHERE field_count >= 6 AND power_state IN ('ON', 'OFF')
GROUP BY device_id
