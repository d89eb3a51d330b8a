SELECT channel_number, count(*)::BIGINT AS events, count(DISTINCT device_id)::BIGINT AS devices,
       max(duration)::INTEGER AS max_duration, sum(duration)::BIGINT AS total_duration
FROM tuning WHERE duration IS NOT NULL AND channel_number IS NOT NULL
GROUP BY channel_number ORDER BY total_duration DESC, channel_number
