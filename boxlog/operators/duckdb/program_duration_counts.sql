SELECT program_id, duration_secs, count(*)::BIGINT AS occurrences
FROM recording WHERE guarded AND duration_secs IS NOT NULL
GROUP BY program_id, duration_secs
