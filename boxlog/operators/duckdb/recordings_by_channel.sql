WITH once AS (
    SELECT DISTINCT line_id, received_at, device_id, program_id, duration_secs
    FROM recording WHERE guarded AND duration_secs IS NOT NULL
),
aired AS (
    SELECT program_id, starts_at, first(struct_pack(airing_id, channel_number) ORDER BY channel_number NULLS LAST, airing_id) AS airing
    FROM airings WHERE program_id IS NOT NULL GROUP BY program_id, starts_at
),
captured AS (
    SELECT once.*, airing.airing_id AS airing_id, airing.channel_number AS channel_number, starts_at
    FROM once ASOF JOIN aired ON once.program_id = aired.program_id AND once.received_at >= aired.starts_at
),
schedule AS (SELECT channel_number, count(*) AS airings FROM airings GROUP BY channel_number),
recorded AS (
    SELECT channel_number, count(DISTINCT airing_id) AS recorded_airings, count(*) AS recordings, count(DISTINCT device_id) AS devices,
           sum(duration_secs)::BIGINT AS total_duration_secs
    FROM captured GROUP BY channel_number
)
SELECT s.channel_number, channel_name, airings, coalesce(recorded_airings, 0) AS recorded_airings, coalesce(recordings, 0) AS recordings,
       coalesce(devices, 0) AS devices, coalesce(total_duration_secs, 0) AS total_duration_secs, coalesce(recorded_airings, 0) / airings AS recorded_share
FROM schedule s LEFT JOIN recorded r ON s.channel_number IS NOT DISTINCT FROM r.channel_number
LEFT JOIN channel_lineup l ON l.channel_number = s.channel_number
