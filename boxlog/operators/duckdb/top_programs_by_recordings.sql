WITH counts AS (
    SELECT program_id, count(*)::BIGINT AS recordings
    FROM recording WHERE guarded AND duration_secs IS NOT NULL AND program_id <> ''
    GROUP BY program_id ORDER BY recordings DESC, program_id LIMIT 10
)
SELECT (row_number() OVER (ORDER BY c.recordings DESC, c.program_id))::INTEGER AS rank, c.program_id, g.title, c.recordings
FROM counts c LEFT JOIN program_guide g ON c.program_id = g.program_id
ORDER BY rank
