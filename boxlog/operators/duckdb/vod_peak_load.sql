WITH streams AS (
    SELECT DISTINCT r.region_code, t.device_id, epoch_us(t.received_at) - duration::BIGINT * 1000000 AS s, epoch_us(t.received_at) AS e
    FROM (SELECT * FROM tuning WHERE duration > 0 AND device_id <> '' AND channel_type = 'VodMediaChannel') t
    ASOF LEFT JOIN device_registry r ON t.device_id = r.device_id AND t.received_at >= r.updated_at
),
days AS (
    SELECT region_code, device_id, day, greatest(s, day * 86400000000) AS s, least(e, (day + 1) * 86400000000) AS e
    FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS day FROM streams)
),
starts AS (SELECT DISTINCT region_code, day, s AS moment FROM days),
load AS (
    SELECT p.region_code, p.day, p.moment, count(DISTINCT d.device_id) AS devices
    FROM starts p JOIN days d ON p.region_code IS NOT DISTINCT FROM d.region_code AND p.day = d.day AND d.s <= p.moment AND p.moment < d.e
    GROUP BY ALL
),
marked AS (SELECT *, max(e) OVER (PARTITION BY region_code, device_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM days),
spent AS (SELECT region_code, day, sum(greatest(e - greatest(s, coalesce(reached, s)), 0)) / 1e6 AS secs FROM marked GROUP BY ALL)
SELECT l.region_code, DATE '1970-01-01' + l.day::INTEGER, max(devices), make_timestamp(arg_min(moment, row(-devices, moment))), any_value(secs)
FROM load l JOIN spent s ON l.region_code IS NOT DISTINCT FROM s.region_code AND l.day = s.day
GROUP BY l.region_code, l.day
