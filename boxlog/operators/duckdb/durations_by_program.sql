SELECT program_id, list_sort(list(duration_secs)) AS durations_secs
FROM recording WHERE guarded AND duration_secs IS NOT NULL
GROUP BY program_id
