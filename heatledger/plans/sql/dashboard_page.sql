WITH headline AS (
    SELECT filter_id, figures.* EXCLUDE (overall_mean, max_temp, min_temp), shown_mean, shown_max, shown_min
    FROM dashboard_filters JOIN figures ON true
    LEFT JOIN (
        SELECT filter_id, sum(round(avg_temp * 100)) / (100 * count(*)) AS shown_mean FROM shown_devices GROUP BY ALL
    ) USING (filter_id)
    LEFT JOIN (
        SELECT filter_id, max(temp_max) AS shown_max, min(temp_min) AS shown_min FROM shown_days GROUP BY ALL
    ) USING (filter_id)
)
SELECT filter_id, 'avg_temp' AS section, device_id AS item,
    row_number() OVER (PARTITION BY filter_id ORDER BY avg_temp DESC, device_id) AS position,
    avg_temp AS value, NULL::VARCHAR AS label
FROM shown_devices
UNION ALL
SELECT filter_id, 'contagem', printf('%02dh', hora),
    row_number() OVER (PARTITION BY filter_id ORDER BY hora), contagem, NULL
FROM dashboard_filters JOIN hourly_view ON true
UNION ALL
SELECT filter_id, unnest(['temp_max', 'temp_min', 'temp_media']), data::VARCHAR,
    row_number() OVER (PARTITION BY filter_id ORDER BY data), unnest([temp_max, temp_min, temp_media]), NULL
FROM shown_days
UNION ALL
SELECT filter_id, 'headline', unnest(['total_readings', 'overall_mean', 'max_temp', 'min_temp']), NULL, NULL, unnest(
    [format('{:,}', total_readings)]
    || [coalesce(printf('%.1f °C', degrees), 'nan °C') FOR degrees IN [shown_mean, shown_max, shown_min]]
)
FROM headline WHERE has_data
UNION ALL
SELECT filter_id, 'insight',
    unnest(['peak_hour', 'peak_hour_readings', 'mean_amplitude', 'hottest_device', 'hottest_mean']),
    NULL, NULL, unnest([
        printf('%02dh', peak_hour), format('{:,}', peak_hour_readings), printf('%.1f °C', mean_amplitude),
        hottest_device, printf('%.1f °C', hottest_mean)
    ])
FROM headline WHERE has_data
UNION ALL
SELECT filter_id, 'warning', 'no_data', NULL, NULL, NULL FROM headline WHERE NOT has_data
UNION ALL
SELECT filter_id, 'warning', 'no_devices', NULL, NULL, NULL FROM headline WHERE has_data AND shown_mean IS NULL
UNION ALL
SELECT filter_id, 'warning', 'no_days', NULL, NULL, NULL FROM headline WHERE has_data AND shown_max IS NULL
