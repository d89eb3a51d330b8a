SELECT device_id, count(*)::BIGINT AS event_count
FROM tuning WHERE field_count >= 6 AND channel_type = 'LiveTVMediaChannel'
GROUP BY device_id ORDER BY event_count DESC, device_id
