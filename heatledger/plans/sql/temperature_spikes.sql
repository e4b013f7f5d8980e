SELECT id, device_id, noted_date, temp, lag(temp) OVER w AS previous_temp, lead(temp) OVER w AS next_temp
FROM series WINDOW w AS (PARTITION BY device_id, location ORDER BY noted_date)
QUALIFY lag(noted_date) OVER w >= noted_date - INTERVAL 6 HOUR
    AND lead(noted_date) OVER w <= noted_date + INTERVAL 6 HOUR
    AND (units - greatest(lag(units) OVER w, lead(units) OVER w) > 5000000000000
        OR least(lag(units) OVER w, lead(units) OVER w) - units > 5000000000000)
