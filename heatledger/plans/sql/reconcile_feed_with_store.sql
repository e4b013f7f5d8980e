SELECT noted_date::DATE AS day,
    count(*) FILTER (s.id IS NULL) AS only_feed,
    count(*) FILTER (f.seq_no IS NULL) AS only_stored,
    count(*) FILTER (f.temp <> s.temp) AS temp_differs,
    count(*) FILTER (f.temp = s.temp AND f.location IS DISTINCT FROM s.location) AS location_differs,
    count(*) FILTER (f.temp = s.temp AND f.location IS NOT DISTINCT FROM s.location) AS identical
FROM storable f FULL JOIN series s USING (device_id, noted_date) GROUP BY 1
