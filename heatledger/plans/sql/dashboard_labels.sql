UNPIVOT (
    SELECT format('{:,}', total_readings) AS total_readings, format('{:,}', peak_hour_readings) AS peak_hour_readings,
        printf('%02dh', peak_hour) AS peak_hour, hottest_device,
        printf('%.1f °C', COLUMNS(['overall_mean', 'max_temp', 'min_temp', 'mean_amplitude', 'hottest_mean']))
    FROM figures WHERE has_data
) ON COLUMNS(*) INTO NAME figure VALUE label
