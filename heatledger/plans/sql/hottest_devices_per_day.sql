SELECT day, row_number() OVER (PARTITION BY day ORDER BY day_mean DESC, device_id)::INT AS position,
    device_id, day_mean AS avg_temp, readings, day_mean - avg(day_mean) OVER (PARTITION BY day) AS above_fleet
FROM day_means QUALIFY position <= 5
