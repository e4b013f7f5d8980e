SELECT device_id, day, count(*) AS readings,
    (max(units) + 5000000000) // 10000000000 / 100 AS temp_max,
    (min(units) + 5000000000) // 10000000000 / 100 AS temp_min,
    sum(2 * units + 10000000000) // (count(*) * 20000000000) / 100 AS temp_media,
    temp_max - temp_min AS amplitude,
    first(noted_date ORDER BY temp DESC, noted_date) AS max_at,
    first(noted_date ORDER BY temp, noted_date) AS min_at
FROM stored GROUP BY device_id, day
