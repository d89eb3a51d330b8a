SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS lines,
       count(DISTINCT device_id) FILTER (WHERE event_code IS NOT NULL AND field_count >= 6 AND device_id <> '')::BIGINT
           AS active_devices
FROM split GROUP BY day ORDER BY day
