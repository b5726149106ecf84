WITH v AS (SELECT collision_index, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference FROM vehicles),
r AS (SELECT collision_index, COUNT(DISTINCT COALESCE(CAST(vehicle_reference AS VARCHAR), '<null>')) AS recorded FROM v GROUP BY collision_index),
c AS (SELECT c.*, CASE WHEN c.number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE c.number_of_vehicles END AS declared, r.recorded,
  CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(date, '%d/%m/%Y')::DATE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END AS day
  FROM collisions c LEFT JOIN r ON c.collision_index = r.collision_index),
g AS (SELECT police_force, COUNT(*) AS collisions,
  COUNT(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_position,
  COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8)) AS outside_box,
  COUNT(*) FILTER (WHERE speed_limit IS NULL OR speed_limit NOT IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80)) AS unusable_speed_limit,
  COUNT(*) FILTER (WHERE day IS NULL) AS unusable_date,
  COUNT(*) FILTER (WHERE (declared IS NULL AND recorded IS NULL) OR COALESCE(declared, 0) <> COALESCE(recorded, 0)) AS vehicle_count_mismatch
  FROM c GROUP BY police_force)
SELECT police_force, CAST(collisions AS BIGINT) AS collisions,
  CAST(missing_position AS DOUBLE) / collisions AS missing_position_share, CAST(outside_box AS DOUBLE) / collisions AS outside_box_share,
  CAST(unusable_speed_limit AS DOUBLE) / collisions AS unusable_speed_limit_share, CAST(unusable_date AS DOUBLE) / collisions AS unusable_date_share,
  CAST(vehicle_count_mismatch AS DOUBLE) / collisions AS vehicle_count_mismatch_share
FROM g
