SELECT count(DISTINCT device_id)::BIGINT AS device_count
FROM recording WHERE field_count >= 6 AND guarded AND frequency = 'Once'
