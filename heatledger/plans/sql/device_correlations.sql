SELECT * FROM site_pairs
