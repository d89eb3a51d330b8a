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
)
SELECT airing_id, channel_number, program_id, starts_at, count(*) AS recordings, count(DISTINCT device_id) AS devices,
       sum(duration_secs)::BIGINT AS total_duration_secs
FROM captured GROUP BY airing_id, channel_number, program_id, starts_at
