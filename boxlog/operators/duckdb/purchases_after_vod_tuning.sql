WITH buys AS (
    SELECT DISTINCT ON (line_id) line_id, device_id, received_at, offer_id
    FROM purchase WHERE price IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''
),
vod AS (
    SELECT device_id, received_at FROM tuning WHERE field_count >= 6 AND channel_type = 'VodMediaChannel'
),
flagged AS (
    SELECT b.offer_id,
           EXISTS (SELECT 1 FROM vod v WHERE v.device_id = b.device_id AND v.received_at <= b.received_at
                   AND epoch_us(b.received_at) - epoch_us(v.received_at) <= 3600000000) AS after_vod
    FROM buys b
)
SELECT offer_id, count(*)::BIGINT AS purchases, count(*) FILTER (WHERE after_vod)::BIGINT AS after_vod_tuning,
       count(*) FILTER (WHERE after_vod) / count(*) AS share
FROM flagged GROUP BY offer_id
