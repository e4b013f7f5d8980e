-- Means are rounded in whole numbers: with temperatures in units of 1e-12 degrees,
-- (2 * sum + n * 1e10) // (n * 2e10) is the mean in hundredths, halves up.
WITH typed AS (
    SELECT seq_no, received_at,
        CASE WHEN room_id NOT IN (
            '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN room_id END AS device_id,
        CASE WHEN regexp_full_match(noted_date, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):\d\d') AND noted_date[7:10] <> '0000'
            THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS noted_date,
        CASE WHEN regexp_full_match(temp, '(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)[\s\v]*')
            THEN try_cast(regexp_replace(temp, '[\s\v]', '', 'g') AS DOUBLE) END AS temp,
        CASE WHEN out_in IN ('In', 'Out') THEN out_in END AS location
    FROM raw_readings
), acceptable AS (
    SELECT * FROM typed WHERE device_id IS NOT NULL AND noted_date IS NOT NULL AND temp BETWEEN 0 AND 80
), clean AS (
    SELECT * FROM acceptable QUALIFY row_number() OVER (PARTITION BY device_id, noted_date ORDER BY seq_no) = 1
), storable AS (
    SELECT * FROM clean WHERE length(device_id) <= 50
), outcomes AS (
    SELECT *, CASE
        WHEN device_id IS NULL OR noted_date IS NULL OR temp IS NULL THEN 'missing'
        WHEN temp NOT BETWEEN 0 AND 80 THEN 'outlier'
        WHEN seq_no IN (SELECT seq_no FROM clean) THEN 'valid'
        ELSE 'duplicate' END AS outcome
    FROM typed
), stored AS (
    SELECT r.*, noted_date::DATE AS day, round(temp * 1e12)::HUGEINT AS units, site_id
    FROM temperature_readings r LEFT JOIN devices USING (device_id)
), series AS (
    SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY device_id, noted_date ORDER BY id) = 1
), day_means AS (
    SELECT device_id, site_id, day, count(*) AS readings,
        (sum(2 * units + 10000000000) // (count(*) * 20000000000))::BIGINT AS hundredths, hundredths / 100 AS day_mean
    FROM stored GROUP BY device_id, site_id, day
), device_view AS (
    SELECT device_id, sum(2 * units + 10000000000) // (count(*) * 20000000000) / 100 AS avg_temp,
        count(*) AS total_leituras
    FROM stored GROUP BY device_id
), hourly_view AS (
    SELECT hour(noted_date)::INT AS hora, count(*) AS contagem,
        sum(2 * units + 10000000000) // (count(*) * 20000000000) / 100 AS temp_media
    FROM stored GROUP BY ALL
), daily_view AS (
    SELECT day AS data,
        (max(units) + 5000000000) // 10000000000 / 100 AS temp_max,
        (min(units) + 5000000000) // 10000000000 / 100 AS temp_min,
        sum(2 * units + 10000000000) // (count(*) * 20000000000) / 100 AS temp_media
    FROM stored GROUP BY day
), figures AS (
    SELECT (SELECT count(*) > 0 FROM stored) AS has_data,
        (SELECT count(*) FROM stored) AS total_readings,
        (SELECT count(*) FROM device_view) AS devices,
        min(data) AS first_day, max(data) AS last_day,
        (SELECT sum(round(avg_temp * 100)) / (100 * count(*)) FROM device_view) AS overall_mean,
        max(temp_max) AS max_temp, min(temp_min) AS min_temp,
        sum(round((temp_max - temp_min) * 100)) / (100 * count(*)) AS mean_amplitude,
        (SELECT first(hora ORDER BY contagem DESC, hora) FROM hourly_view) AS peak_hour,
        (SELECT max(contagem) FROM hourly_view) AS peak_hour_readings,
        (SELECT first(device_id ORDER BY avg_temp DESC, device_id) FROM device_view) AS hottest_device,
        (SELECT max(avg_temp) FROM device_view) AS hottest_mean
    FROM daily_view
), shown_devices AS (
    SELECT filter_id, v.* FROM dashboard_filters JOIN device_view v
        ON coalesce(len(device_ids), 0) = 0 OR list_contains(device_ids, device_id)
), shown_days AS (
    SELECT filter_id, v.* FROM dashboard_filters JOIN daily_view v
        ON CASE WHEN len(period_dates) = 2 AND period_dates[1] IS NOT NULL AND period_dates[2] IS NOT NULL
            THEN data BETWEEN period_dates[1] AND period_dates[2] ELSE true END
), site_pairs AS (
    SELECT site_id, a.device_id AS device_a, b.device_id AS device_b, count(*) AS shared_days,
        CASE WHEN min(a.day_mean) < max(a.day_mean) AND min(b.day_mean) < max(b.day_mean)
            THEN corr(a.day_mean, b.day_mean) END AS correlation,
        avg(abs(a.day_mean - b.day_mean)) AS mean_distance
    FROM day_means a JOIN day_means b USING (site_id, day)
    WHERE a.device_id < b.device_id GROUP BY ALL HAVING count(*) >= 14
)
