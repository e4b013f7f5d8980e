WITH marked AS (
    SELECT *,
        coalesce(lag(temp) OVER w >= 35 AND noted_date <= lag(noted_date) OVER w + INTERVAL 6 HOUR, false) AS goes_on
    FROM series WINDOW w AS (PARTITION BY device_id ORDER BY noted_date)
), numbered AS (
    SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY device_id ORDER BY noted_date) AS episode
    FROM marked WHERE temp >= 35
)
SELECT device_id, min(noted_date) AS started_at, max(noted_date) AS ended_at, count(*) AS readings,
    max(temp) AS peak_temp, first(noted_date ORDER BY temp DESC, noted_date) AS peak_at
FROM numbered GROUP BY device_id, episode
