SELECT device_id, lag(noted_date) OVER (PARTITION BY device_id ORDER BY noted_date) AS gap_start,
    noted_date AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes,
    CASE WHEN interval_minutes >= 1 THEN interval_minutes ELSE 60 END AS expected_minutes
FROM series LEFT JOIN devices USING (device_id) QUALIFY gap_minutes > 3 * expected_minutes::BIGINT
