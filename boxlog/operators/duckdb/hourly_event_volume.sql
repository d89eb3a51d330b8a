SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, event_code, count(*)::BIGINT AS lines
FROM split GROUP BY hour, event_code ORDER BY hour, event_code NULLS LAST
