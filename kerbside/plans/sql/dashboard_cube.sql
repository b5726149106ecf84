WITH c AS (SELECT collision_index, CASE WHEN collision_year NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN collision_year END AS collision_year, CASE WHEN police_force NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN police_force END AS police_force, CASE WHEN speed_limit IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80) THEN speed_limit END AS speed_limit, CASE WHEN light_conditions NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN light_conditions END AS light_conditions, CASE WHEN urban_or_rural_area NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN urban_or_rural_area END AS urban_or_rural_area, CASE WHEN collision_severity NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN collision_severity END AS collision_severity FROM collisions WHERE (latitude IS NULL OR longitude IS NULL OR (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8))),
k AS (SELECT collision_index,
  CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END AS vehicle_reference,
  CASE WHEN casualty_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_reference END AS casualty_reference,
  CASE WHEN casualty_severity NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_severity END AS casualty_severity
  FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END, CASE WHEN casualty_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_reference END ORDER BY o) AS k FROM (SELECT *, row_number() OVER () AS o FROM casualties)) WHERE k = 1),
ks AS (SELECT collision_index, count(*) AS casualties, count(*) FILTER (WHERE casualty_severity IN (1, 2)) AS ksi FROM k GROUP BY collision_index),
t AS (SELECT coalesce(CAST(collision_year AS VARCHAR), 'unknown') AS collision_year, coalesce(CAST(police_force AS VARCHAR), 'unknown') AS police_force, coalesce(CAST(speed_limit AS VARCHAR), 'unknown') AS speed_limit, coalesce(CAST(light_conditions AS VARCHAR), 'unknown') AS light_conditions, coalesce(CAST(urban_or_rural_area AS VARCHAR), 'unknown') AS urban_or_rural_area, collision_severity, casualties, ksi FROM c LEFT JOIN ks USING (collision_index))
SELECT coalesce(collision_year, 'all') AS collision_year, coalesce(police_force, 'all') AS police_force, coalesce(speed_limit, 'all') AS speed_limit, coalesce(light_conditions, 'all') AS light_conditions, coalesce(urban_or_rural_area, 'all') AS urban_or_rural_area, count(*) AS collisions, count(*) FILTER (WHERE collision_severity = 1) AS fatal_collisions,
  CAST(coalesce(sum(casualties), 0) AS BIGINT) AS casualties, CAST(coalesce(sum(ksi), 0) AS BIGINT) AS ksi_casualties
FROM t GROUP BY CUBE (t.collision_year, t.police_force, t.speed_limit, t.light_conditions, t.urban_or_rural_area)
