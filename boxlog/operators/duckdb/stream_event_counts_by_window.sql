SELECT time_bucket(INTERVAL 10 MINUTE, received_at AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, received_at AT TIME ZONE 'UTC') + INTERVAL 10 MINUTE AS window_end,
       event_code, count(*)::BIGINT AS lines
FROM split GROUP BY ALL
