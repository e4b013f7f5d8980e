WITH latest AS (
    SELECT device_id, noted_date AS last_seen, temp AS last_temp FROM stored WHERE noted_date < '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY noted_date DESC, id) = 1
)
SELECT device_id, d.device_id IS NOT NULL AS registered, last_seen, last_temp,
    (epoch_us(TIMESTAMP '2024-03-01') - epoch_us(last_seen)) / 3.6e9 AS silent_hours,
    CASE WHEN last_seen IS NULL THEN 'never' WHEN silent_hours > 24 THEN 'silent' ELSE 'active' END AS status
FROM latest FULL JOIN devices d USING (device_id)
