WITH events AS (
    SELECT DISTINCT ON (line_id) line_id, device_id, received_at, button_name
    FROM button WHERE field_count >= 6
),
pairs AS (
    SELECT lag(button_name) OVER (PARTITION BY device_id ORDER BY received_at, line_id) AS from_button,
           button_name AS to_button
    FROM events
)
SELECT from_button, to_button, count(*)::BIGINT AS transitions
FROM pairs WHERE from_button IS NOT NULL
GROUP BY from_button, to_button
