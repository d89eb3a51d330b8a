SELECT s.power_state, count(DISTINCT p.device_id)::BIGINT AS device_count
FROM (VALUES ('ON', 0), ('OFF', 1)) AS s(power_state, ord)
LEFT JOIN power p ON p.power_state = s.power_state AND p.field_count >= 6
GROUP BY s.power_state, s.ord ORDER BY s.ord
