SELECT d.device_id, d.day, d.day_mean, count(*)::INT AS baseline_days, avg(b.day_mean) AS baseline_mean,
    stddev_samp(b.day_mean) AS baseline_stddev, (d.day_mean - baseline_mean) / baseline_stddev AS z_score
FROM day_means d JOIN day_means b ON b.device_id = d.device_id AND b.day BETWEEN d.day - 14 AND d.day - 1
GROUP BY d.device_id, d.day, d.day_mean
HAVING count(*) >= 7 AND min(b.day_mean) < max(b.day_mean) AND abs(round(z_score, 6)) > 3
