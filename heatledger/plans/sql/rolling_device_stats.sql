SELECT id, device_id, noted_date, count(*) OVER w AS readings_24h, avg(temp) OVER w AS mean_24h,
    max(temp) OVER w AS max_24h
FROM temperature_readings
WINDOW w AS (PARTITION BY device_id ORDER BY epoch_us(noted_date) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
