SELECT device_id, count(*)::BIGINT AS event_count
FROM recording WHERE field_count >= 6 AND guarded AND frequency = 'Once'
GROUP BY device_id ORDER BY event_count DESC, device_id
