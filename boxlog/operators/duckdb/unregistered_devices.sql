SELECT device_id, count(*)::BIGINT AS lines, min(received_at) AS first_seen
FROM split
WHERE event_code IS NOT NULL AND field_count >= 6 AND device_id <> ''
  AND device_id NOT IN (SELECT device_id FROM device_registry)
GROUP BY device_id ORDER BY lines DESC, device_id
