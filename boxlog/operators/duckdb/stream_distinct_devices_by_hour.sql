SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, count(DISTINCT device_id)::BIGINT AS devices
FROM split WHERE event_code IS NOT NULL AND field_count >= 6 AND device_id <> ''
GROUP BY hour
