SELECT g.program_id, g.title, g.genre, count(*)::BIGINT AS recordings, count(DISTINCT r.device_id)::BIGINT AS devices,
       sum(r.duration_secs)::BIGINT AS total_duration_secs
FROM recording r JOIN program_guide g ON r.program_id = g.program_id
WHERE r.guarded AND r.duration_secs IS NOT NULL
GROUP BY g.program_id, g.title, g.genre
