SELECT line_id, received_at, device_id, power_state FROM power
