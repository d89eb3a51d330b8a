SELECT event_code, count(*)::BIGINT AS lines, count(DISTINCT line_id)::BIGINT AS distinct_line_ids,
       count(DISTINCT device_id)::BIGINT AS devices,
       count(*) FILTER (WHERE field_count < 6)::BIGINT AS short_lines,
       count(*) FILTER (WHERE bad_xml)::BIGINT AS bad_xml_lines,
       count(*) FILTER (WHERE payload IS NOT NULL AND NOT contains(payload, '<d>'))::BIGINT AS unguarded_lines
FROM decoded
GROUP BY event_code ORDER BY lines DESC, event_code NULLS LAST
