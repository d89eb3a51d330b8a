WITH events AS (
    SELECT DISTINCT ON (line_id) line_id, device_id, received_at, duration
    FROM tuning WHERE field_count >= 6 AND duration IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                     OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
    FROM events WINDOW w AS (PARTITION BY device_id ORDER BY received_at, line_id)
),
numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY device_id ORDER BY received_at, line_id ROWS UNBOUNDED PRECEDING) AS s
    FROM marked
)
SELECT device_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*)::BIGINT AS events, sum(duration)::BIGINT AS total_duration
FROM numbered GROUP BY device_id, s
