WITH steps AS (
    SELECT device_id, CASE WHEN interval_minutes >= 1 THEN interval_minutes::BIGINT * 60 END AS configured_seconds,
        epoch_us(noted_date) - lag(epoch_us(noted_date)) OVER (PARTITION BY device_id ORDER BY noted_date) AS micros
    FROM series LEFT JOIN devices USING (device_id)
)
SELECT device_id, count(*) AS samples, min(micros) / 1e6 AS shortest_seconds, median(micros) / 1e6 AS median_seconds,
    max(micros) / 1e6 AS longest_seconds, configured_seconds,
    avg((micros BETWEEN configured_seconds * 900000 AND configured_seconds * 1100000)::INT) AS on_schedule
FROM steps GROUP BY device_id, configured_seconds
