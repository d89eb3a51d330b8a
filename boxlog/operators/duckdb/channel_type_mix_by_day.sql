SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, channel_type,
       count(DISTINCT line_id)::BIGINT AS events, count(DISTINCT device_id)::BIGINT AS devices
FROM tuning WHERE field_count >= 6
GROUP BY day, channel_type ORDER BY day, channel_type
