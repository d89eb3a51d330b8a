WITH owners AS (
    SELECT DISTINCT ON (device_id) device_id, household_id FROM device_registry ORDER BY device_id, updated_at DESC
)
SELECT o.household_id, count(DISTINCT t.device_id)::BIGINT AS devices, count(*)::BIGINT AS events,
       sum(t.duration)::BIGINT AS total_duration, max(t.duration)::INTEGER AS max_duration
FROM tuning t JOIN owners o ON t.device_id = o.device_id
WHERE t.field_count >= 6 AND t.duration IS NOT NULL
GROUP BY o.household_id
