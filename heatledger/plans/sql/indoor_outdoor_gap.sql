SELECT site_id, day,
    count(*) FILTER (location = 'In') AS in_readings,
    count(*) FILTER (location = 'Out') AS out_readings,
    sum(2 * units + 10000000000) FILTER (location = 'In') // (in_readings * 20000000000) / 100 AS in_mean,
    sum(2 * units + 10000000000) FILTER (location = 'Out') // (out_readings * 20000000000) / 100 AS out_mean,
    in_mean - out_mean AS gap
FROM stored WHERE site_id IS NOT NULL AND location IS NOT NULL GROUP BY site_id, day
