WITH versions AS (
    SELECT DISTINCT ON (device_id, updated_at) device_id, updated_at, firmware FROM device_registry
),
days AS (
    SELECT unnest(generate_series(min(CAST(updated_at AT TIME ZONE 'UTC' AS DATE)),
                                  max(CAST(updated_at AT TIME ZONE 'UTC' AS DATE)), INTERVAL 1 DAY))::DATE AS day
    FROM versions
),
running AS (
    SELECT d.day, v.device_id, v.firmware,
           row_number() OVER (PARTITION BY d.day, v.device_id ORDER BY v.updated_at DESC) AS newest
    FROM days d JOIN versions v ON CAST(v.updated_at AT TIME ZONE 'UTC' AS DATE) <= d.day
)
SELECT firmware, day, count(*)::BIGINT AS devices FROM running WHERE newest = 1 GROUP BY firmware, day
