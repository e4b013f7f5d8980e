SELECT device_id FROM device_view ORDER BY avg_temp DESC, device_id
