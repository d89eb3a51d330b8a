SELECT device_id, max(duration)::INTEGER AS max_duration
FROM tuning WHERE field_count >= 6 AND duration IS NOT NULL
GROUP BY device_id ORDER BY max_duration DESC, device_id LIMIT 5
