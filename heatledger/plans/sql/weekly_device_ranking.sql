WITH weeks AS (
    SELECT device_id, date_trunc('week', day)::DATE AS week_start,
        sum(2 * units + 10000000000) // (count(*) * 20000000000) / 100 AS avg_temp
    FROM stored GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY avg_temp DESC) AS heat_rank FROM weeks
)
SELECT w.*, w.avg_temp - earlier.avg_temp AS temp_change, earlier.heat_rank - w.heat_rank AS places_gained
FROM ranked w LEFT JOIN ranked earlier ON earlier.device_id = w.device_id AND earlier.week_start = w.week_start - 7
