SELECT line_id, received_at, device_id, button_name FROM button
