WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, channel_type, device_id, duration,
           CAST(hour(received_at AT TIME ZONE 'UTC') AS INTEGER) AS hour
    FROM tuning WHERE field_count >= 6
)
SELECT channel_type, hour, count(*)::BIGINT AS events, count(DISTINCT device_id)::BIGINT AS devices,
       coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM lines GROUP BY channel_type, hour ORDER BY channel_type, hour
