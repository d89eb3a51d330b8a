SELECT button_name, list_sort(list(device_id)) AS device_ids
FROM button WHERE field_count >= 6
GROUP BY button_name ORDER BY button_name DESC
