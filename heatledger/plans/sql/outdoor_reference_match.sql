WITH outdoor AS (
    SELECT * FROM stored WHERE location = 'Out'
    QUALIFY row_number() OVER (PARTITION BY site_id, noted_date ORDER BY id) = 1
), indoor AS (
    SELECT * FROM stored WHERE location = 'In'
), latest AS (
    SELECT i.id, o.id AS outdoor_id, o.temp AS outdoor_temp,
        (epoch_us(i.noted_date) - epoch_us(o.noted_date)) / 1e6 AS age_seconds
    FROM indoor i ASOF JOIN outdoor o ON o.site_id = i.site_id AND o.noted_date <= i.noted_date
)
SELECT id, site_id, temp, outdoor_id, outdoor_temp, age_seconds
FROM indoor LEFT JOIN (SELECT * FROM latest WHERE age_seconds <= 6 * 3600) USING (id)
