SELECT * REPLACE (CASE WHEN speed_limit IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80) THEN speed_limit END AS speed_limit) FROM collisions
