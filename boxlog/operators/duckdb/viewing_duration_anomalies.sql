WITH events AS (
    SELECT DISTINCT ON (line_id) line_id, device_id, channel_number, duration
    FROM tuning WHERE duration IS NOT NULL AND channel_number IS NOT NULL
),
medians AS (
    SELECT channel_number, median(duration)::DOUBLE AS channel_median FROM events GROUP BY channel_number
)
SELECT e.line_id, e.device_id, e.channel_number, e.duration, m.channel_median
FROM events e JOIN medians m USING (channel_number)
WHERE m.channel_median > 0 AND e.duration > 5 * m.channel_median
