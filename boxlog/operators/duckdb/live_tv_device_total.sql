SELECT count(DISTINCT device_id)::BIGINT AS device_count
FROM tuning WHERE field_count >= 6 AND channel_type = 'LiveTVMediaChannel'
