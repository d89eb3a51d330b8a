SELECT line_id, received_at, event_code, device_id, program_id, duration_secs, frequency, guarded FROM recording
