SELECT line_id, count(*)::BIGINT AS copies, min(received_at) AS received_at
FROM box_log GROUP BY line_id HAVING count(*) >= 2 ORDER BY copies DESC, line_id
