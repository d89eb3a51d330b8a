WITH events AS (
    SELECT DISTINCT ON (line_id) line_id, device_id, received_at, channel_number
    FROM tuning WHERE field_count >= 6 AND channel_number IS NOT NULL
),
pairs AS (
    SELECT lag(channel_number) OVER (PARTITION BY device_id ORDER BY received_at, line_id) AS from_channel,
           channel_number AS to_channel
    FROM events
),
counts AS (
    SELECT from_channel, to_channel, count(*) AS n
    FROM pairs WHERE from_channel IS NOT NULL AND from_channel <> to_channel
    GROUP BY from_channel, to_channel
)
SELECT from_channel, arg_max(to_channel, n * 1000000000 - to_channel)::INTEGER AS predicted_channel,
       max(n) / sum(n) AS probability, sum(n)::BIGINT AS support
FROM counts GROUP BY from_channel
