SELECT filter_id, (SELECT count(*) FROM stored) AS total_readings,
    coalesce(devices_shown, 0) AS devices_shown, coalesce(days_shown, 0) AS days_shown, overall_mean, max_temp, min_temp
FROM dashboard_filters
LEFT JOIN (
    SELECT filter_id, count(*) AS devices_shown, avg(avg_temp) AS overall_mean FROM shown_devices GROUP BY ALL
) USING (filter_id)
LEFT JOIN (
    SELECT filter_id, count(*) AS days_shown, max(temp_max) AS max_temp, min(temp_min) AS min_temp
    FROM shown_days GROUP BY ALL
) USING (filter_id)
