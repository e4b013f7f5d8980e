SELECT location, floor(temp)::INT AS band, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY location) AS share,
    sum(count(*)) OVER (PARTITION BY location ORDER BY band) / sum(count(*)) OVER (PARTITION BY location)
        AS cumulative_share
FROM stored GROUP BY location, band
