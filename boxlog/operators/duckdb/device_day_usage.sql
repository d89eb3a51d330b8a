WITH joined AS (
    SELECT d.line_id, d.device_id, d.received_at::DATE AS day, d.event_code, t.duration, t.channel_type, p.price,
           r.guarded AS recorded, g.guarded AND g.has_bad_blocks AS bad
    FROM decoded d
    LEFT JOIN tuning t ON t.rid = d.rid LEFT JOIN purchase p ON p.rid = d.rid
    LEFT JOIN recording r ON r.rid = d.rid LEFT JOIN diagnostic g ON g.rid = d.rid
    WHERE d.event_code IS NOT NULL AND d.device_id <> '' AND NOT d.bad_xml
      AND NOT (d.event_code = 100 AND (t.duration IS NULL OR t.channel_number IS NULL))
      AND NOT (d.event_code IN (102, 113) AND p.price IS NULL) AND NOT (d.event_code IN (115, 118) AND r.duration_secs IS NULL)
),
once AS (SELECT DISTINCT * FROM joined)
SELECT device_id, day, count(*) AS lines, count(*) FILTER (event_code = 100) AS tunings, coalesce(sum(duration), 0)::BIGINT AS viewing_secs,
       coalesce(sum(duration) FILTER (channel_type = 'LiveTVMediaChannel'), 0)::BIGINT AS live_tv_secs,
       count(*) FILTER (event_code IN (102, 113)) AS purchases, coalesce(sum(price), 0) AS spend,
       count(*) FILTER (event_code = 107) AS button_presses, count(*) FILTER (recorded) AS recordings, count(*) FILTER (bad) AS bad_block_lines
FROM once GROUP BY device_id, day
