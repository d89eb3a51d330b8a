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
merged AS (SELECT device_id, channel_number, min(s) AS s, max(e) AS e FROM numbered GROUP BY device_id, channel_number, run)
SELECT a.airing_id, a.channel_number, a.program_id, a.starts_at, count(DISTINCT device_id) AS viewers,
       coalesce(sum(least(e, epoch_us(ends_at)) - greatest(s, epoch_us(starts_at))) FILTER (device_id IS NOT NULL), 0) / 1e6 AS viewing_secs,
       coalesce(sum(least(e, epoch_us(ends_at)) - greatest(s, epoch_us(starts_at))) FILTER (device_id IS NOT NULL), 0) / (epoch_us(any_value(ends_at)) - epoch_us(a.starts_at)) AS avg_audience
FROM airings a
LEFT JOIN merged m ON m.channel_number = a.channel_number AND m.s < epoch_us(a.ends_at) AND m.e > epoch_us(a.starts_at)
WHERE a.ends_at > a.starts_at
GROUP BY a.airing_id, a.channel_number, a.program_id, a.starts_at
