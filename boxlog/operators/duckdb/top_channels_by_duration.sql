SELECT channel_number, max(duration)::INTEGER AS max_duration
FROM tuning WHERE duration IS NOT NULL AND channel_number IS NOT NULL
GROUP BY channel_number ORDER BY max_duration DESC, channel_number LIMIT 5
