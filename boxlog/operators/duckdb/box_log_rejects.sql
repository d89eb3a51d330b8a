WITH reasons AS (
    SELECT d.line_id, d.received_at, d.line AS raw_line,
           CASE WHEN d.event_code IS NULL THEN 'bad_event_code'
                WHEN d.field_count < 6 THEN 'missing_field'
                WHEN d.bad_xml THEN 'bad_xml'
                WHEN d.event_code = 100 AND (t.duration IS NULL OR t.channel_number IS NULL) THEN 'bad_number'
                WHEN d.event_code IN (115, 118) AND r.duration_secs IS NULL THEN 'bad_number'
                WHEN d.event_code IN (102, 113) AND p.price IS NULL THEN 'bad_number'
           END AS reason
    FROM decoded d
    LEFT JOIN tuning t ON t.rid = d.rid
    LEFT JOIN recording r ON r.rid = d.rid
    LEFT JOIN purchase p ON p.rid = d.rid
)
SELECT line_id, received_at, raw_line, reason FROM reasons WHERE reason IS NOT NULL
