WITH offsets AS (
    SELECT device_id, site_id, day, day_mean - median(day_mean) OVER peers AS gap
    FROM day_means WHERE site_id IS NOT NULL
    WINDOW peers AS (PARTITION BY site_id, day) QUALIFY count(*) OVER peers >= 3
)
SELECT device_id, site_id, count(*) AS days, avg(gap) AS mean_offset,
    regr_slope(gap, day - DATE '2024-01-01') AS drift_per_day
FROM offsets GROUP BY ALL HAVING count(*) >= 14
