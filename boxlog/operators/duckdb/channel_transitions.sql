WITH events AS (
    SELECT DISTINCT ON (line_id) line_id, device_id, received_at, channel_number
    FROM tuning WHERE field_count >= 6 AND channel_number IS NOT NULL
),
pairs AS (
    SELECT lag(channel_number) OVER (PARTITION BY device_id ORDER BY received_at, line_id) AS from_channel,
           channel_number AS to_channel
    FROM events
)
SELECT from_channel, to_channel, count(*)::BIGINT AS transitions
FROM pairs WHERE from_channel IS NOT NULL AND from_channel <> to_channel
GROUP BY from_channel, to_channel
