WITH summary AS (
    SELECT channel_number, count(*)::BIGINT AS events, count(DISTINCT device_id)::BIGINT AS devices,
           sum(duration)::BIGINT AS total_duration
    FROM tuning WHERE duration IS NOT NULL AND channel_number IS NOT NULL
    GROUP BY channel_number
)
SELECT s.channel_number, l.channel_number IS NOT NULL AS in_lineup, l.channel_name, l.service_type, l.genre,
       s.events, s.devices, s.total_duration
FROM summary s LEFT JOIN channel_lineup l ON s.channel_number = l.channel_number
ORDER BY s.total_duration DESC, s.channel_number
