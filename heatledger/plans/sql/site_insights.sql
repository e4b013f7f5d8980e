WITH of_devices AS (
    SELECT site_id, sum(total_leituras)::BIGINT AS total_readings, count(*) AS devices, avg(avg_temp) AS overall_mean,
        first(device_id ORDER BY avg_temp DESC, device_id) AS hottest_device, max(avg_temp) AS hottest_mean
    FROM device_view LEFT JOIN devices USING (device_id) GROUP BY site_id
), site_days AS (
    SELECT site_id, day, (max(units) + 5000000000) // 10000000000 / 100 AS high,
        (min(units) + 5000000000) // 10000000000 / 100 AS low
    FROM stored GROUP BY ALL
), of_days AS (
    SELECT site_id, min(day) AS first_day, max(day) AS last_day, max(high) AS max_temp, min(low) AS min_temp,
        avg(high - low) AS mean_amplitude
    FROM site_days GROUP BY site_id
), of_hours AS (
    SELECT site_id, hour(noted_date)::INT AS peak_hour, count(*) AS peak_hour_readings FROM stored GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY peak_hour_readings DESC, peak_hour) = 1
)
SELECT v.site_id, total_readings, v.devices, first_day, last_day, overall_mean, max_temp, min_temp, mean_amplitude,
    peak_hour, peak_hour_readings, hottest_device, hottest_mean
FROM of_devices v
JOIN of_days d ON d.site_id IS NOT DISTINCT FROM v.site_id
JOIN of_hours h ON h.site_id IS NOT DISTINCT FROM v.site_id
