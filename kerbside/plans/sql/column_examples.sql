WITH o_collisions AS (SELECT *, row_number() OVER () AS _ord FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions)), o_vehicles AS (SELECT *, row_number() OVER () AS _ord FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles)), o_casualties AS (SELECT *, row_number() OVER () AS _ord FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN casualty_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_reference END AS casualty_reference, CASE WHEN casualty_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_class END AS casualty_class, CASE WHEN sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_casualty END AS sex_of_casualty, CASE WHEN age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_casualty END AS age_of_casualty, CASE WHEN age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_casualty END AS age_band_of_casualty, CASE WHEN casualty_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_severity END AS casualty_severity, CASE WHEN pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE pedestrian_location END AS pedestrian_location, CASE WHEN car_passenger IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE car_passenger END AS car_passenger, CASE WHEN casualty_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_type END AS casualty_type, CASE WHEN casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_home_area_type END AS casualty_home_area_type, CASE WHEN casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_imd_decile END AS casualty_imd_decile) FROM casualties)) SELECT table_name, column_name, CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY _ord) AS BIGINT) AS position, value FROM (SELECT 'Collisions' AS table_name, 'collision_index' AS column_name, _ord, CAST(collision_index AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'collision_year' AS column_name, _ord, CAST(collision_year AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'collision_ref_no' AS column_name, _ord, CAST(collision_ref_no AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'longitude' AS column_name, _ord, CAST(longitude + 0.0 AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'latitude' AS column_name, _ord, CAST(latitude + 0.0 AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'police_force' AS column_name, _ord, CAST(police_force AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'collision_severity' AS column_name, _ord, CAST(collision_severity AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'number_of_vehicles' AS column_name, _ord, CAST(number_of_vehicles AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'number_of_casualties' AS column_name, _ord, CAST(number_of_casualties AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'date' AS column_name, _ord, CAST(date AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'day_of_week' AS column_name, _ord, CAST(day_of_week AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'time' AS column_name, _ord, CAST(time AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'local_authority_ons_district' AS column_name, _ord, CAST(local_authority_ons_district AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'first_road_class' AS column_name, _ord, CAST(first_road_class AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'road_type' AS column_name, _ord, CAST(road_type AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'speed_limit' AS column_name, _ord, CAST(speed_limit AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'junction_detail' AS column_name, _ord, CAST(junction_detail AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'light_conditions' AS column_name, _ord, CAST(light_conditions AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'weather_conditions' AS column_name, _ord, CAST(weather_conditions AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'road_surface_conditions' AS column_name, _ord, CAST(road_surface_conditions AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'urban_or_rural_area' AS column_name, _ord, CAST(urban_or_rural_area AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'did_police_officer_attend_scene_of_accident' AS column_name, _ord, CAST(did_police_officer_attend_scene_of_accident AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Collisions' AS table_name, 'lsoa_of_accident_location' AS column_name, _ord, CAST(lsoa_of_accident_location AS VARCHAR) AS value FROM o_collisions UNION ALL SELECT 'Vehicles' AS table_name, 'collision_index' AS column_name, _ord, CAST(collision_index AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'collision_year' AS column_name, _ord, CAST(collision_year AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'vehicle_reference' AS column_name, _ord, CAST(vehicle_reference AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'vehicle_type' AS column_name, _ord, CAST(vehicle_type AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'towing_and_articulation' AS column_name, _ord, CAST(towing_and_articulation AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'vehicle_manoeuvre' AS column_name, _ord, CAST(vehicle_manoeuvre AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'journey_purpose_of_driver' AS column_name, _ord, CAST(journey_purpose_of_driver AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'sex_of_driver' AS column_name, _ord, CAST(sex_of_driver AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'age_of_driver' AS column_name, _ord, CAST(age_of_driver AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'age_band_of_driver' AS column_name, _ord, CAST(age_band_of_driver AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'engine_capacity_cc' AS column_name, _ord, CAST(engine_capacity_cc AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'propulsion_code' AS column_name, _ord, CAST(propulsion_code AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'age_of_vehicle' AS column_name, _ord, CAST(age_of_vehicle AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'generic_make_model' AS column_name, _ord, CAST(generic_make_model AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'driver_imd_decile' AS column_name, _ord, CAST(driver_imd_decile AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'lsoa_of_driver' AS column_name, _ord, CAST(lsoa_of_driver AS VARCHAR) AS value FROM o_vehicles UNION ALL SELECT 'Casualties' AS table_name, 'collision_index' AS column_name, _ord, CAST(collision_index AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'collision_year' AS column_name, _ord, CAST(collision_year AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'vehicle_reference' AS column_name, _ord, CAST(vehicle_reference AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_reference' AS column_name, _ord, CAST(casualty_reference AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_class' AS column_name, _ord, CAST(casualty_class AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'sex_of_casualty' AS column_name, _ord, CAST(sex_of_casualty AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'age_of_casualty' AS column_name, _ord, CAST(age_of_casualty AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'age_band_of_casualty' AS column_name, _ord, CAST(age_band_of_casualty AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_severity' AS column_name, _ord, CAST(casualty_severity AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'pedestrian_location' AS column_name, _ord, CAST(pedestrian_location AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'car_passenger' AS column_name, _ord, CAST(car_passenger AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_type' AS column_name, _ord, CAST(casualty_type AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_home_area_type' AS column_name, _ord, CAST(casualty_home_area_type AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_imd_decile' AS column_name, _ord, CAST(casualty_imd_decile AS VARCHAR) AS value FROM o_casualties UNION ALL SELECT 'Casualties' AS table_name, 'lsoa_of_casualty' AS column_name, _ord, CAST(lsoa_of_casualty AS VARCHAR) AS value FROM o_casualties) WHERE value IS NOT NULL QUALIFY position <= 10
