WITH events AS (
    SELECT DISTINCT ON (line_id) line_id, device_id, received_at, power_state
    FROM power WHERE field_count >= 6 AND power_state IN ('ON', 'OFF')
),
pairs AS (
    SELECT device_id, power_state,
           lag(power_state) OVER (PARTITION BY device_id ORDER BY received_at, line_id) AS prev
    FROM events
)
SELECT device_id, count(*) FILTER (WHERE prev = 'OFF' AND power_state = 'ON')::BIGINT AS power_cycles
FROM pairs GROUP BY device_id
