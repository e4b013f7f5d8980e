SELECT device_id, noted_date, count(*) AS copies, count(DISTINCT temp) AS distinct_temps,
    min(temp) AS temp_min, max(temp) AS temp_max, arg_min(temp, seq_no) AS kept_temp,
    count(DISTINCT location) = 2 AS in_and_out
FROM acceptable GROUP BY device_id, noted_date HAVING distinct_temps > 1 OR in_and_out
