SELECT 'latitude' AS column_name, 'Collisions' AS table_name, CAST(-90 AS DOUBLE) AS lo, CAST(90 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(latitude AS DOUBLE) < -90 OR CAST(latitude AS DOUBLE) > 90) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions)) AS violations
UNION ALL SELECT 'longitude' AS column_name, 'Collisions' AS table_name, CAST(-180 AS DOUBLE) AS lo, CAST(180 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(longitude AS DOUBLE) < -180 OR CAST(longitude AS DOUBLE) > 180) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions)) AS violations
UNION ALL SELECT 'collision_year' AS column_name, 'Collisions' AS table_name, CAST(2010 AS DOUBLE) AS lo, CAST(2100 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(collision_year AS DOUBLE) < 2010 OR CAST(collision_year AS DOUBLE) > 2100) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions)) AS violations
UNION ALL SELECT 'age_of_driver' AS column_name, 'Collisions' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(110 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'age_of_vehicle' AS column_name, 'Collisions' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(80 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'engine_capacity_cc' AS column_name, 'Collisions' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(12000 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'latitude' AS column_name, 'Vehicles' AS table_name, CAST(-90 AS DOUBLE) AS lo, CAST(90 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'longitude' AS column_name, 'Vehicles' AS table_name, CAST(-180 AS DOUBLE) AS lo, CAST(180 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'collision_year' AS column_name, 'Vehicles' AS table_name, CAST(2010 AS DOUBLE) AS lo, CAST(2100 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(collision_year AS DOUBLE) < 2010 OR CAST(collision_year AS DOUBLE) > 2100) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles)) AS violations
UNION ALL SELECT 'age_of_driver' AS column_name, 'Vehicles' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(110 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(age_of_driver AS DOUBLE) < 0 OR CAST(age_of_driver AS DOUBLE) > 110) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles)) AS violations
UNION ALL SELECT 'age_of_vehicle' AS column_name, 'Vehicles' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(80 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(age_of_vehicle AS DOUBLE) < 0 OR CAST(age_of_vehicle AS DOUBLE) > 80) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles)) AS violations
UNION ALL SELECT 'engine_capacity_cc' AS column_name, 'Vehicles' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(12000 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(engine_capacity_cc AS DOUBLE) < 0 OR CAST(engine_capacity_cc AS DOUBLE) > 12000) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles)) AS violations
UNION ALL SELECT 'latitude' AS column_name, 'Casualties' AS table_name, CAST(-90 AS DOUBLE) AS lo, CAST(90 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'longitude' AS column_name, 'Casualties' AS table_name, CAST(-180 AS DOUBLE) AS lo, CAST(180 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'collision_year' AS column_name, 'Casualties' AS table_name, CAST(2010 AS DOUBLE) AS lo, CAST(2100 AS DOUBLE) AS hi, (SELECT CAST(COUNT(*) FILTER (WHERE CAST(collision_year AS DOUBLE) < 2010 OR CAST(collision_year AS DOUBLE) > 2100) AS BIGINT) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN casualty_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_reference END AS casualty_reference, CASE WHEN casualty_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_class END AS casualty_class, CASE WHEN sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_casualty END AS sex_of_casualty, CASE WHEN age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_casualty END AS age_of_casualty, CASE WHEN age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_casualty END AS age_band_of_casualty, CASE WHEN casualty_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_severity END AS casualty_severity, CASE WHEN pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE pedestrian_location END AS pedestrian_location, CASE WHEN car_passenger IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE car_passenger END AS car_passenger, CASE WHEN casualty_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_type END AS casualty_type, CASE WHEN casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_home_area_type END AS casualty_home_area_type, CASE WHEN casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_imd_decile END AS casualty_imd_decile) FROM casualties)) AS violations
UNION ALL SELECT 'age_of_driver' AS column_name, 'Casualties' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(110 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'age_of_vehicle' AS column_name, 'Casualties' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(80 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'engine_capacity_cc' AS column_name, 'Casualties' AS table_name, CAST(0 AS DOUBLE) AS lo, CAST(12000 AS DOUBLE) AS hi, CAST(0 AS BIGINT) AS violations
