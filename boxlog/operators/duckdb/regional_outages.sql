WITH placed AS (
    SELECT DISTINCT r.region_code, epoch(date_trunc('hour', s.received_at))::BIGINT // 3600 AS hour, s.device_id
    FROM split s ASOF JOIN device_registry r ON s.device_id = r.device_id AND s.received_at >= r.updated_at
    WHERE s.event_code IS NOT NULL AND s.device_id <> '' AND r.region_code IS NOT NULL
),
hours AS (
    SELECT region_code, hour, count(device_id) AS active
    FROM (SELECT DISTINCT region_code FROM placed)
    CROSS JOIN (SELECT unnest(range(min(epoch(received_at)::BIGINT // 3600), max(epoch(received_at)::BIGINT // 3600) + 1)) AS hour FROM box_log)
    LEFT JOIN placed USING (region_code, hour) GROUP BY ALL
),
down AS (
    SELECT a.region_code, a.hour, a.active, median(b.active) AS usual
    FROM hours a JOIN hours b ON a.region_code = b.region_code AND a.hour % 168 = b.hour % 168 AND a.hour <> b.hour
    GROUP BY ALL HAVING a.active < 0.5 * median(b.active)
),
runs AS (SELECT *, hour - row_number() OVER (PARTITION BY region_code ORDER BY hour) AS run FROM down)
SELECT region_code, make_timestamp(min(hour) * 3600000000), make_timestamp((max(hour) + 1) * 3600000000), count(*), min(active / usual)
FROM runs GROUP BY region_code, run
