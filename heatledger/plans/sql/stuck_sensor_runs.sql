WITH marked AS (
    SELECT *,
        coalesce(lag(temp) OVER w = temp AND noted_date <= lag(noted_date) OVER w + INTERVAL 6 HOUR, false) AS goes_on
    FROM series WINDOW w AS (PARTITION BY device_id ORDER BY noted_date)
), numbered AS (
    SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY device_id ORDER BY noted_date) AS run FROM marked
)
SELECT device_id, min(noted_date) AS started_at, max(noted_date) AS ended_at, count(*) AS readings, temp
FROM numbered GROUP BY device_id, run, temp HAVING readings >= 5 AND ended_at >= started_at + INTERVAL 12 HOUR
