SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY avg_temp DESC, device_id) AS position FROM shown_devices
