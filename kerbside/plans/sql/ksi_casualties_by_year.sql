WITH co AS (SELECT *, row_number() OVER () AS _ord FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN casualty_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_reference END AS casualty_reference, CASE WHEN casualty_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_class END AS casualty_class, CASE WHEN sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_casualty END AS sex_of_casualty, CASE WHEN age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_casualty END AS age_of_casualty, CASE WHEN age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_casualty END AS age_band_of_casualty, CASE WHEN casualty_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_severity END AS casualty_severity, CASE WHEN pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE pedestrian_location END AS pedestrian_location, CASE WHEN car_passenger IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE car_passenger END AS car_passenger, CASE WHEN casualty_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_type END AS casualty_type, CASE WHEN casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_home_area_type END AS casualty_home_area_type, CASE WHEN casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_imd_decile END AS casualty_imd_decile) FROM casualties)), k AS (SELECT * FROM (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, vehicle_reference, casualty_reference ORDER BY _ord) AS _rk FROM co) WHERE _rk = 1)), c AS (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions)
SELECT c.collision_year, CAST(COUNT(*) FILTER (WHERE k.casualty_severity = 1) AS BIGINT) AS killed, CAST(COUNT(*) FILTER (WHERE k.casualty_severity = 2) AS BIGINT) AS seriously_injured,
CAST(COUNT(*) FILTER (WHERE k.casualty_severity = 3) AS BIGINT) AS slightly_injured, CAST(COUNT(*) FILTER (WHERE k.casualty_severity IN (1, 2)) AS BIGINT) AS ksi
FROM k JOIN c ON k.collision_index = c.collision_index WHERE c.collision_year IS NOT NULL GROUP BY c.collision_year
