WITH viewing AS (
    SELECT device_id, channel_number, epoch_us(received_at) - duration::BIGINT * 1000000 AS s, epoch_us(received_at) AS e
    FROM tuning
    WHERE duration > 0 AND channel_number IS NOT NULL AND device_id <> '' AND channel_type = 'LiveTVMediaChannel'
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY device_id, channel_number ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM viewing
),
numbered AS (
    SELECT *, count(*) FILTER (reached IS NULL OR s > reached)
        OVER (PARTITION BY device_id, channel_number ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
),
merged AS (SELECT device_id, channel_number, min(s) AS s, max(e) AS e FROM numbered GROUP BY device_id, channel_number, run),
follows AS (SELECT *, lead(airing_id) OVER (PARTITION BY channel_number ORDER BY starts_at, airing_id) AS next_id FROM airings),
pairs AS (
    SELECT a.airing_id, a.channel_number, a.program_id, a.starts_at, n.airing_id AS next_id, n.program_id AS next_program_id,
           epoch_us(n.starts_at) AS s, epoch_us(n.ends_at) AS e
    FROM follows a JOIN airings n ON n.airing_id = a.next_id WHERE a.ends_at > a.starts_at AND n.ends_at > n.starts_at
),
viewers AS (
    SELECT DISTINCT a.airing_id, m.device_id FROM airings a
    JOIN merged m ON m.channel_number = a.channel_number AND m.s < epoch_us(a.ends_at) AND m.e > epoch_us(a.starts_at)
    WHERE a.ends_at > a.starts_at
),
leavers AS (
    SELECT v.airing_id, v.device_id, p.channel_number, p.s, p.e FROM viewers v JOIN pairs p USING (airing_id)
    ANTI JOIN viewers n ON n.airing_id = p.next_id AND n.device_id = v.device_id
),
moved AS (
    SELECT l.airing_id, count(DISTINCT l.device_id) AS switched FROM leavers l
    JOIN merged m ON m.device_id = l.device_id AND m.channel_number <> l.channel_number AND m.s < l.e AND m.e > l.s
    GROUP BY l.airing_id
),
total AS (SELECT airing_id, count(*) AS n FROM viewers GROUP BY airing_id),
gone AS (SELECT airing_id, count(*) AS n FROM leavers GROUP BY airing_id)
SELECT p.airing_id, p.channel_number, p.program_id, p.starts_at, p.next_id, p.next_program_id, coalesce(t.n, 0), coalesce(f.n, 0),
       coalesce(t.n, 0) - coalesce(g.n, 0), coalesce(switched, 0), coalesce(g.n, 0) - coalesce(switched, 0), (t.n - coalesce(g.n, 0)) / t.n
FROM pairs p LEFT JOIN total t USING (airing_id) LEFT JOIN total f ON f.airing_id = p.next_id
LEFT JOIN gone g ON g.airing_id = p.airing_id LEFT JOIN moved m ON m.airing_id = p.airing_id
