WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, received_at, event_code, device_id, f[4] AS clock FROM split
),
clocked AS (
    SELECT *, CASE WHEN regexp_matches(clock, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                   THEN TRY_STRPTIME(clock, '%Y-%m-%d %H:%M:%S') END AS box_time
    FROM lines
)
SELECT line_id, event_code, device_id, box_time, received_at,
       floor((epoch_us(received_at AT TIME ZONE 'UTC') - epoch_us(box_time)) / 1000000)::BIGINT AS lateness_secs
FROM clocked
WHERE box_time >= TIMESTAMP '2000-01-01 00:00:00'
  AND epoch_us(received_at AT TIME ZONE 'UTC') - epoch_us(box_time) > 3600000000::BIGINT
