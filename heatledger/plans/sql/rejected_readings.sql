SELECT r.seq_no, r.room_id, r.noted_date, r.temp, r.out_in, o.outcome AS reason,
    CASE WHEN o.device_id IS NULL THEN 'room_id' WHEN o.noted_date IS NULL THEN 'noted_date'
        WHEN o.outcome <> 'duplicate' THEN 'temp' END AS bad_field,
    CASE WHEN o.outcome = 'duplicate' THEN c.seq_no END AS kept_seq_no
FROM raw_readings r
JOIN outcomes o ON o.seq_no = r.seq_no
LEFT JOIN clean c ON c.device_id = o.device_id AND c.noted_date = o.noted_date
WHERE o.outcome <> 'valid'
