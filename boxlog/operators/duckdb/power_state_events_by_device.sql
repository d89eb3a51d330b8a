SELECT power_state, device_id, count(*)::BIGINT AS event_count
FROM power WHERE field_count >= 6 AND power_state IN ('ON', 'OFF')
GROUP BY power_state, device_id
ORDER BY CASE power_state WHEN 'ON' THEN 0 ELSE 1 END, event_count DESC, device_id
