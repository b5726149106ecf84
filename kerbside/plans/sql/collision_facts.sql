WITH c AS (SELECT collision_index, CASE WHEN collision_year NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN collision_year END AS collision_year, collision_ref_no, latitude, longitude, CASE WHEN police_force NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN police_force END AS police_force, CASE WHEN collision_severity NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN collision_severity END AS collision_severity, CASE WHEN number_of_vehicles NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN number_of_casualties END AS number_of_casualties, CASE WHEN speed_limit IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80) THEN speed_limit END AS speed_limit, CASE WHEN light_conditions NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN light_conditions END AS light_conditions, CASE WHEN weather_conditions NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN weather_conditions END AS weather_conditions, CASE WHEN urban_or_rural_area NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN urban_or_rural_area END AS urban_or_rural_area FROM collisions WHERE (latitude IS NULL OR longitude IS NULL OR (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8))),
v AS (SELECT collision_index,
  CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END AS vehicle_reference,
  CASE WHEN vehicle_type NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_type END AS vehicle_type,
  CASE WHEN age_of_driver NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN age_of_driver END AS age_of_driver
  FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END ORDER BY o) AS k FROM (SELECT *, row_number() OVER () AS o FROM vehicles)) WHERE k = 1),
k AS (SELECT collision_index,
  CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END AS vehicle_reference,
  CASE WHEN casualty_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_reference END AS casualty_reference,
  CASE WHEN casualty_class NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_class END AS casualty_class,
  CASE WHEN casualty_severity NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_severity END AS casualty_severity
  FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END, CASE WHEN casualty_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_reference END ORDER BY o) AS k FROM (SELECT *, row_number() OVER () AS o FROM casualties)) WHERE k = 1),
vs AS (SELECT collision_index, count(*) AS vehicles, min(age_of_driver) FILTER (WHERE age_of_driver BETWEEN 0 AND 110) AS youngest_driver,
  max(age_of_driver) FILTER (WHERE age_of_driver BETWEEN 0 AND 110) AS oldest_driver,
  list_sort(list(DISTINCT vehicle_type) FILTER (WHERE vehicle_type IS NOT NULL)) AS vehicle_types FROM v GROUP BY collision_index),
ks AS (SELECT collision_index, count(*) AS casualties, count(*) FILTER (WHERE casualty_severity = 1) AS killed, count(*) FILTER (WHERE casualty_severity = 2) AS seriously_injured,
  count(*) FILTER (WHERE casualty_severity = 3) AS slightly_injured, count(*) FILTER (WHERE casualty_class = 3) AS pedestrians FROM k GROUP BY collision_index)
SELECT c.*, coalesce(vehicles, 0) AS vehicles, coalesce(casualties, 0) AS casualties, coalesce(killed, 0) AS killed, coalesce(seriously_injured, 0) AS seriously_injured,
  coalesce(slightly_injured, 0) AS slightly_injured, coalesce(pedestrians, 0) AS pedestrians, youngest_driver, oldest_driver, coalesce(vehicle_types, []) AS vehicle_types
FROM c LEFT JOIN vs USING (collision_index) LEFT JOIN ks USING (collision_index)
