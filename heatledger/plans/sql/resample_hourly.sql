WITH spans AS (
    SELECT device_id, noted_date AS t0, temp AS v0, lead(noted_date) OVER w AS t1, lead(temp) OVER w AS v1
    FROM series WINDOW w AS (PARTITION BY device_id ORDER BY noted_date)
), points AS (
    SELECT *, unnest(generate_series(date_trunc('hour', t0), t1, INTERVAL 1 HOUR)) AS grid_time
    FROM spans WHERE t1 <= t0 + INTERVAL 6 HOUR
)
SELECT device_id, grid_time,
    v0 + (v1 - v0) * (epoch_us(grid_time) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) AS temp, true AS interpolated
FROM points WHERE grid_time > t0 AND grid_time < t1
UNION ALL
SELECT device_id, noted_date, temp, false FROM series WHERE noted_date = date_trunc('hour', noted_date)
