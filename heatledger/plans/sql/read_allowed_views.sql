WITH sizes AS (
    SELECT 'avg_temp_por_dispositivo' AS view_name, count(*) AS view_rows FROM device_view
    UNION ALL SELECT 'leituras_por_hora', count(*) FROM hourly_view
    UNION ALL SELECT 'temp_max_min_por_dia', count(*) FROM daily_view
)
SELECT filter_id, view_name, view_rows IS NOT NULL AS allowed, view_rows
FROM dashboard_filters LEFT JOIN sizes USING (view_name)
