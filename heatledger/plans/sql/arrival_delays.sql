WITH delays AS (
    SELECT received_at::DATE AS received_day, (epoch_us(received_at) - epoch_us(noted_date)) / 1e6 AS delay,
        noted_date < lag(noted_date) OVER (PARTITION BY device_id ORDER BY seq_no) AS overtaken
    FROM acceptable
)
SELECT received_day, count(*) AS readings,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
    count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS later,
    median(delay) AS median_delay,
    count(*) FILTER (overtaken) AS out_of_order
FROM delays GROUP BY received_day
