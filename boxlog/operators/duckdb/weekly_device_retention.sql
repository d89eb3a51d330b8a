WITH active AS (
    SELECT DISTINCT device_id, CAST(date_trunc('week', CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week
    FROM split WHERE event_code IS NOT NULL AND field_count >= 6 AND device_id <> ''
),
weeks AS (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM active
),
earlier AS (
    SELECT a.week, a.device_id, max(b.week) AS prev_week
    FROM active a LEFT JOIN active b ON b.device_id = a.device_id AND b.week < a.week
    GROUP BY a.week, a.device_id
)
SELECT w.week,
       (SELECT count(*) FROM earlier e WHERE e.week = w.week)::BIGINT AS active_devices,
       (SELECT count(*) FROM earlier e WHERE e.week = w.week AND e.prev_week IS NULL)::BIGINT AS new_devices,
       (SELECT count(*) FROM earlier e WHERE e.week = w.week AND e.prev_week = w.week - 7)::BIGINT AS returning_devices,
       (SELECT count(*) FROM earlier e WHERE e.week = w.week AND e.prev_week < w.week - 7)::BIGINT AS resumed_devices,
       (SELECT count(*) FROM active p WHERE p.week = w.week - 7
            AND NOT EXISTS (SELECT 1 FROM active c WHERE c.device_id = p.device_id AND c.week = w.week))::BIGINT
           AS lapsed_devices
FROM weeks w ORDER BY w.week
