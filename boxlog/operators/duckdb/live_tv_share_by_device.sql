SELECT device_id, count(*)::BIGINT AS tuning_events,
       count(*) FILTER (WHERE channel_type = 'LiveTVMediaChannel')::BIGINT AS live_events,
       count(*) FILTER (WHERE channel_type = 'LiveTVMediaChannel') / count(*) AS live_share
FROM tuning WHERE field_count >= 6
GROUP BY device_id
