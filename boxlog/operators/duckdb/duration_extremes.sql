SELECT max(duration_secs)::INTEGER AS max_duration_secs, min(duration_secs)::INTEGER AS min_duration_secs
FROM recording WHERE event_code = 118 AND duration_secs IS NOT NULL
