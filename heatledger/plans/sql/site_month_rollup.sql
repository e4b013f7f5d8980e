SELECT (3 - grouping(site_id) - grouping(month_start) - grouping(location))::INT AS level,
    site_id, month_start, location, count(*) AS readings, count(DISTINCT device_id) AS devices,
    avg(temp) AS temp_mean, max(temp) AS temp_max, min(temp) AS temp_min
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM stored)
GROUP BY ROLLUP (site_id, month_start, location) HAVING count(*) > 0
