SELECT seq_no, device_id, noted_date, temp, location FROM clean
