SELECT * FROM shown_days
