SELECT frequency, count(*)::BIGINT AS recordings, count(DISTINCT device_id)::BIGINT AS devices
FROM recording WHERE field_count >= 6 AND guarded
GROUP BY frequency ORDER BY recordings DESC, frequency
