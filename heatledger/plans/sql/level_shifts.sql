WITH splits AS (
    SELECT device_id, day AS shift_day, count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
        avg(day_mean) OVER earlier AS mean_before, avg(day_mean) OVER later AS mean_after,
        days_before * var_pop(day_mean) OVER earlier + days_after * var_pop(day_mean) OVER later AS cost
    FROM day_means
    WINDOW earlier AS (PARTITION BY device_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY device_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), cheapest AS (
    SELECT * FROM splits WHERE days_before >= 7 AND days_after >= 7
    QUALIFY cost <= min(cost) OVER (PARTITION BY device_id) + 0.000001
)
SELECT * EXCLUDE (cost) FROM cheapest QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY shift_day) = 1
