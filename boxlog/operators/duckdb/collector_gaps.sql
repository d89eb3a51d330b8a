WITH hours AS (
    SELECT DISTINCT f[1] AS collector, try_strptime(f[2] || f[3], '%Y%m%d%H') AS hour
    FROM (SELECT regexp_extract_all(source_file, '^(edge[0-9]{2})/([0-9]{8})/stb_([0-9]{2})_[0-9a-f]{8}\.log$', 0) AS whole,
                 [regexp_extract(source_file, '^(edge[0-9]{2})/', 1), regexp_extract(source_file, '/([0-9]{8})/', 1), regexp_extract(source_file, 'stb_([0-9]{2})_', 1)] AS f
          FROM box_log)
    WHERE len(whole) = 1 AND try_strptime(f[2] || f[3], '%Y%m%d%H') IS NOT NULL
),
wanted AS (
    SELECT collector, unnest(generate_series((SELECT min(hour) FROM hours), (SELECT max(hour) FROM hours), INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT collector FROM hours)
),
missing AS (
    SELECT collector, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY collector ORDER BY hour) AS run
    FROM wanted ANTI JOIN hours USING (collector, hour)
)
SELECT collector, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS missing_hours FROM missing GROUP BY collector, run
