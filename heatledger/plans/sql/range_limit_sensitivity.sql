WITH limits AS (
    SELECT low_limit, unnest([50, 80, 100]) AS high_limit FROM (VALUES (-20), (0), (10)) lows(low_limit)
), judged AS (
    SELECT low_limit, high_limit, temp, temp BETWEEN low_limit AND high_limit AS inside,
        row_number() OVER (PARTITION BY low_limit, high_limit, device_id, noted_date, inside ORDER BY seq_no) AS copy_no
    FROM limits LEFT JOIN typed ON device_id IS NOT NULL AND noted_date IS NOT NULL
)
SELECT low_limit, high_limit,
    count(*) FILTER (NOT inside) AS outlier_rows,
    count(*) FILTER (inside AND copy_no > 1) AS duplicate_rows,
    count(*) FILTER (inside AND copy_no = 1) AS valid_rows,
    avg(temp) FILTER (inside AND copy_no = 1) AS temp_mean
FROM judged GROUP BY ALL
