WITH junk AS (
    SELECT rid, device_id, received_at FROM diagnostic WHERE guarded AND has_bad_blocks
),
tagged AS (
    SELECT j.rid, j.device_id, r.firmware
    FROM junk j ASOF LEFT JOIN device_registry r
      ON j.device_id = r.device_id AND j.received_at >= r.updated_at
)
SELECT firmware, count(*)::BIGINT AS junk_lines, count(DISTINCT device_id)::BIGINT AS devices
FROM tagged GROUP BY firmware ORDER BY junk_lines DESC, firmware NULLS LAST
