WITH grid AS (
    SELECT (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour_of_day FROM range(168) cells(cell)
)
SELECT weekday, hour_of_day, count(id) AS readings, count(DISTINCT device_id) AS devices, avg(temp) AS temp_mean,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY weekday), 0) AS share
FROM grid LEFT JOIN stored ON isodow(noted_date) = weekday AND hour(noted_date) = hour_of_day
GROUP BY weekday, hour_of_day
