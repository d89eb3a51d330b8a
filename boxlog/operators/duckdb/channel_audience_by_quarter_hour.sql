WITH viewing AS (
    SELECT device_id, channel_number, epoch_us(received_at) - duration::BIGINT * 1000000 AS s, epoch_us(received_at) AS e
    FROM tuning
    WHERE duration > 0 AND channel_number IS NOT NULL AND device_id <> '' AND channel_type = 'LiveTVMediaChannel'
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY device_id, channel_number ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM viewing
),
numbered AS (
    SELECT *, count(*) FILTER (reached IS NULL OR s > reached)
        OVER (PARTITION BY device_id, channel_number ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
),
merged AS (SELECT device_id, channel_number, min(s) AS s, max(e) AS e FROM numbered GROUP BY device_id, channel_number, run),
quarters AS (SELECT *, unnest(range(s // 900000000, (e - 1) // 900000000 + 1)) AS q FROM merged),
seen AS (
    SELECT q, channel_number, count(DISTINCT device_id) AS viewers, sum(least(e, (q + 1) * 900000000) - greatest(s, q * 900000000)) AS micros
    FROM quarters GROUP BY q, channel_number
)
SELECT to_timestamp(q * 900), channel_number, viewers, micros / 1e6, micros / sum(micros) OVER (PARTITION BY q) FROM seen
