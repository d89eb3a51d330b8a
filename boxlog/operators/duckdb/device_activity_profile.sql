SELECT device_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE event_code = 100)::BIGINT AS tuning,
       count(*) FILTER (WHERE event_code = 101)::BIGINT AS power,
       count(*) FILTER (WHERE event_code IN (102, 113))::BIGINT AS purchases,
       count(*) FILTER (WHERE event_code = 107)::BIGINT AS buttons,
       count(*) FILTER (WHERE event_code IN (115, 118))::BIGINT AS recordings,
       count(*) FILTER (WHERE event_code = 0)::BIGINT AS diagnostics,
       count(*) FILTER (WHERE event_code NOT IN (0, 100, 101, 102, 107, 113, 115, 118))::BIGINT AS other_codes,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM split WHERE event_code IS NOT NULL AND field_count >= 6
GROUP BY device_id
