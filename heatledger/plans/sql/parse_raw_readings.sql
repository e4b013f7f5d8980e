WITH shaped AS (
    SELECT seq_no,
        CASE regexp_replace(noted_date, '\d', '9', 'g')
            WHEN '99-99-9999 99:99' THEN 1
            WHEN '99-99-9999 99:99:99' THEN 2
            WHEN '99/99/9999 99:99' THEN 3
            WHEN '9999-99-99 99:99:99' THEN 4
            WHEN '9999-99-99T99:99:99' THEN 5
        END AS shape,
        try_strptime(noted_date, [
            '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'
        ]) AS parsed
    FROM raw_readings
), fitting AS (
    SELECT * FROM shaped WHERE shape > 0 AND year(parsed) > 0
)
SELECT seq_no, device_id, parsed AS noted_date, shape::INT AS format_no, temp, location
FROM typed LEFT JOIN fitting USING (seq_no)
