-- Decoded box log for DuckDB, written independently of the Spark decoder: the
-- payload grammar is checked and read with regular expressions instead of an
-- XML parser.  The grammar covers one root element whose children are empty
-- elements with double-quoted attributes, the form every collector writes.
-- Other query files are appended to these common table expressions.
raw AS (
    SELECT row_number() OVER () AS rid, line_id, received_at, source_file, line,
           string_split(line, '^') AS f
    FROM box_log
),
split AS (
    SELECT rid, line_id, received_at, source_file, line, f, len(f) AS field_count,
           CASE WHEN regexp_matches(f[3], '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS INTEGER) END AS event_code,
           f[5] AS payload,
           f[6] AS device_id
    FROM raw
),
checked AS (
    SELECT *,
           payload IS NOT NULL AND NOT (
               regexp_matches(payload,
                   '^\s*<[A-Za-z_][A-Za-z0-9_.:-]*(?:\s+[A-Za-z_][A-Za-z0-9_.:-]*\s*=\s*"[^"<&]*(?:&(?:amp|lt|gt|quot|apos);[^"<&]*)*")*\s*(?:/>|>\s*(?:<[A-Za-z_][A-Za-z0-9_.:-]*(?:\s+[A-Za-z_][A-Za-z0-9_.:-]*\s*=\s*"[^"<&]*(?:&(?:amp|lt|gt|quot|apos);[^"<&]*)*")*\s*(?:/>|>\s*</[A-Za-z_][A-Za-z0-9_.:-]*\s*>)\s*)*</[A-Za-z_][A-Za-z0-9_.:-]*\s*>)\s*$')
               AND (regexp_matches(payload, '^\s*<[^<>]*/>\s*$')
                    OR regexp_extract(payload, '^\s*<([A-Za-z_][A-Za-z0-9_.:-]*)', 1)
                       = regexp_extract(payload, '</([A-Za-z_][A-Za-z0-9_.:-]*)\s*>\s*$', 1))
           ) AS bad_xml
    FROM split
),
decoded AS (
    SELECT *,
           CASE WHEN payload IS NULL OR bad_xml THEN []
                ELSE list_transform(
                    regexp_extract_all(regexp_replace(payload, '^\s*<[^>]*>', ''),
                                       '<[A-Za-z_][A-Za-z0-9_.:-]*((?:\s+[A-Za-z_][A-Za-z0-9_.:-]*\s*=\s*"[^"]*")*)\s*/?>', 1),
                    lambda a: {
                        'name': CASE WHEN regexp_matches(a, '\sn\s*=')
                                     THEN replace(replace(replace(replace(replace(
                                          regexp_extract(a, '\sn\s*=\s*"([^"]*)"', 1),
                                          '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END,
                        'value': CASE WHEN regexp_matches(a, '\sv\s*=')
                                      THEN replace(replace(replace(replace(replace(
                                           regexp_extract(a, '\sv\s*=\s*"([^"]*)"', 1),
                                           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END
                    })
           END AS attrs
    FROM checked
),
usable AS (
    SELECT * FROM decoded WHERE event_code IS NOT NULL AND payload IS NOT NULL AND NOT bad_xml
),
tuning AS (
    SELECT rid, line_id, received_at, field_count, device_id,
           CASE WHEN regexp_matches(d, '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(regexp_replace(d, '^\s+|\s+$', '', 'g') AS INTEGER) END AS duration,
           CASE WHEN regexp_matches(c, '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(regexp_replace(c, '^\s+|\s+$', '', 'g') AS INTEGER) END AS channel_number,
           channel_type
    FROM (
        SELECT *,
               coalesce(list_filter(attrs, lambda a: a.name = 'Duration')[-1].value, '0') AS d,
               coalesce(list_filter(attrs, lambda a: a.name = 'ChannelNumber')[-1].value, '0') AS c,
               coalesce(list_filter(attrs, lambda a: a.name = 'ChannelType')[-1].value, '') AS channel_type
        FROM usable WHERE event_code = 100
    )
),
power AS (
    SELECT rid, line_id, received_at, field_count, device_id,
           coalesce(list_filter(attrs, lambda a: a.name = 'PowerState')[-1].value, '') AS power_state
    FROM usable WHERE event_code = 101
),
purchase AS (
    SELECT rid, line_id, received_at, field_count, device_id, event_code, offer_id, currency,
           CASE WHEN regexp_matches(p, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(regexp_replace(p, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM (
        SELECT *,
               coalesce(list_filter(attrs, lambda a: a.name = 'OfferId')[-1].value, '') AS offer_id,
               coalesce(list_filter(attrs, lambda a: a.name = 'Price' AND length(a.value) > 0)[-1].value, '0') AS p,
               coalesce(list_filter(attrs, lambda a: a.name = 'Currency' AND length(a.value) > 0)[-1].value, '') AS currency
        FROM usable WHERE event_code IN (102, 113)
    )
),
button AS (
    SELECT rid, line_id, received_at, field_count, device_id,
           coalesce(list_filter(attrs, lambda a: a.name = 'ButtonName' AND length(a.value) > 0)[-1].value, '') AS button_name
    FROM usable WHERE event_code = 107
),
recording AS (
    SELECT rid, line_id, received_at, field_count, device_id, event_code, program_id, frequency, guarded,
           CASE WHEN regexp_matches(s, '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(regexp_replace(s, '^\s+|\s+$', '', 'g') AS INTEGER) END AS duration_secs
    FROM (
        SELECT *,
               coalesce(list_filter(attrs, lambda a: a.name = 'ProgramId')[-1].value, '') AS program_id,
               coalesce(list_filter(attrs, lambda a: a.name = 'DurationSecs' AND length(a.value) > 0)[-1].value, '0') AS s,
               coalesce(list_filter(attrs, lambda a: a.name = 'Frequency' AND length(a.value) > 0)[-1].value, '') AS frequency,
               contains(payload, '<d>') AS guarded
        FROM usable WHERE event_code IN (115, 118)
    )
),
diagnostic AS (
    SELECT rid, line_id, received_at, field_count, device_id, line,
           len(list_filter(attrs, lambda a: a.name = 'BadBlocks')) > 0 AS has_bad_blocks,
           contains(payload, '<d>') AS guarded,
           list_filter(attrs, lambda a: a.name = 'BadBlocks' AND length(a.value) > 0)[-1].value AS bad_blocks_text
    FROM usable WHERE event_code = 0
)
