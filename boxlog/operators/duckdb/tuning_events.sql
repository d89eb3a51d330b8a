SELECT line_id, received_at, device_id, duration, channel_number, channel_type FROM tuning
