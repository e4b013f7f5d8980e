SELECT device_id, count(*) AS raw_rows,
    count(*) FILTER (outcome = 'missing') AS missing_rows,
    count(*) FILTER (outcome = 'outlier') AS outlier_rows,
    count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
    count(*) FILTER (outcome = 'valid') AS valid_rows,
    count(*) FILTER (outcome = 'valid' AND location IS NULL) AS unlocated_rows,
    100 * valid_rows / raw_rows AS yield_pct
FROM outcomes GROUP BY device_id
