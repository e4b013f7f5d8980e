WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_id, slot_hours, day, hour(noted_date) // slot_hours ORDER BY noted_date
    ) = 1 AS kept
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS slot_hours FROM series)
), per_day AS (
    SELECT device_id, slot_hours, count(*) AS n, count(*) FILTER (kept) AS n_kept,
        sum(2 * units + 10000000000) // (n * 20000000000) / 100 AS mean_of_all,
        sum(2 * units + 10000000000) FILTER (kept) // (n_kept * 20000000000) / 100 AS mean_of_kept,
        max(temp) - max(temp) FILTER (kept) AS missed
    FROM marked GROUP BY device_id, slot_hours, day
)
SELECT device_id, slot_hours, sum(n)::BIGINT AS readings, sum(n_kept)::BIGINT AS kept_readings,
    avg(abs(mean_of_all - mean_of_kept)) AS mean_error, max(missed) AS missed_peak
FROM per_day GROUP BY ALL
