SELECT line_id, received_at, event_code, device_id, offer_id, price FROM purchase
