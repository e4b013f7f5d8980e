SELECT device_id, count(*) AS readings, quantile_cont(temp, 0.05) AS p05, quantile_cont(temp, 0.5) AS p50,
    quantile_cont(temp, 0.95) AS p95, stddev_samp(temp) AS temp_stddev
FROM stored GROUP BY device_id
