WITH spans AS (
    SELECT *, lead(noted_date) OVER (PARTITION BY device_id ORDER BY noted_date) AS next_time FROM series
), sides AS (
    SELECT device_id, temp, noted_date, least(next_time, noted_date + INTERVAL 6 HOUR) AS until,
        unnest([day, day + 1]) AS day
    FROM spans WHERE next_time IS NOT NULL
), held AS (
    SELECT *,
        (epoch_us(least(until, (day + 1)::TIMESTAMP)) - epoch_us(greatest(noted_date, day::TIMESTAMP))) / 3.6e9 AS h
    FROM sides
)
SELECT device_id, day, sum(h) AS covered_hours, sum(h * temp) / sum(h) AS weighted_mean,
    coalesce(sum(h) FILTER (temp >= 35), 0) AS hot_hours
FROM held WHERE h > 0 GROUP BY ALL
