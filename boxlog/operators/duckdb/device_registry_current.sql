SELECT DISTINCT ON (device_id) device_id, household_id, model, firmware, region_code, activated_on, updated_at, status
FROM device_registry ORDER BY device_id, updated_at DESC
