SELECT * FROM collisions WHERE (latitude IS NULL OR longitude IS NULL OR (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8))
