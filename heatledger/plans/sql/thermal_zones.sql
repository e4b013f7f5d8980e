WITH RECURSIVE links AS (
    SELECT unnest([device_a, device_b]) AS here, unnest([device_b, device_a]) AS there
    FROM site_pairs WHERE round(correlation, 6) >= 0.7
), reach AS (
    SELECT device_id, site_id, device_id AS here FROM devices WHERE site_id IS NOT NULL
    UNION SELECT device_id, site_id, there FROM reach JOIN links USING (here)
)
SELECT device_id, site_id, min(here) AS zone_id, count(*) AS zone_size FROM reach GROUP BY ALL
