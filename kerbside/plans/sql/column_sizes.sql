WITH n_collisions AS (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions), n_vehicles AS (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles), n_casualties AS (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN casualty_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_reference END AS casualty_reference, CASE WHEN casualty_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_class END AS casualty_class, CASE WHEN sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_casualty END AS sex_of_casualty, CASE WHEN age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_casualty END AS age_of_casualty, CASE WHEN age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_casualty END AS age_band_of_casualty, CASE WHEN casualty_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_severity END AS casualty_severity, CASE WHEN pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE pedestrian_location END AS pedestrian_location, CASE WHEN car_passenger IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE car_passenger END AS car_passenger, CASE WHEN casualty_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_type END AS casualty_type, CASE WHEN casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_home_area_type END AS casualty_home_area_type, CASE WHEN casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_imd_decile END AS casualty_imd_decile) FROM casualties), s AS (SELECT 'Collisions' AS table_name, 'collision_index' AS column_name, 'string' AS dtype, CAST(COUNT(collision_index) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_index)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_index)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_index) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(collision_index)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'collision_year' AS column_name, 'bigint' AS dtype, CAST(COUNT(collision_year) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_year)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_year)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_year) AS BIGINT) AS nunique, CAST(8 * COUNT(collision_year) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'collision_ref_no' AS column_name, 'string' AS dtype, CAST(COUNT(collision_ref_no) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_ref_no)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_ref_no)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_ref_no) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(collision_ref_no)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'longitude' AS column_name, 'double' AS dtype, CAST(COUNT(longitude) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(longitude)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(longitude)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT longitude + 0.0) AS BIGINT) AS nunique, CAST(8 * COUNT(longitude) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'latitude' AS column_name, 'double' AS dtype, CAST(COUNT(latitude) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(latitude)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(latitude)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT latitude + 0.0) AS BIGINT) AS nunique, CAST(8 * COUNT(latitude) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'police_force' AS column_name, 'bigint' AS dtype, CAST(COUNT(police_force) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(police_force)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(police_force)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT police_force) AS BIGINT) AS nunique, CAST(8 * COUNT(police_force) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'collision_severity' AS column_name, 'bigint' AS dtype, CAST(COUNT(collision_severity) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_severity)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_severity)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_severity) AS BIGINT) AS nunique, CAST(8 * COUNT(collision_severity) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'number_of_vehicles' AS column_name, 'bigint' AS dtype, CAST(COUNT(number_of_vehicles) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(number_of_vehicles)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(number_of_vehicles)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT number_of_vehicles) AS BIGINT) AS nunique, CAST(8 * COUNT(number_of_vehicles) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'number_of_casualties' AS column_name, 'bigint' AS dtype, CAST(COUNT(number_of_casualties) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(number_of_casualties)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(number_of_casualties)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT number_of_casualties) AS BIGINT) AS nunique, CAST(8 * COUNT(number_of_casualties) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'date' AS column_name, 'string' AS dtype, CAST(COUNT(date) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(date)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(date)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT date) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(date)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'day_of_week' AS column_name, 'bigint' AS dtype, CAST(COUNT(day_of_week) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(day_of_week)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(day_of_week)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT day_of_week) AS BIGINT) AS nunique, CAST(8 * COUNT(day_of_week) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'time' AS column_name, 'string' AS dtype, CAST(COUNT(time) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(time)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(time)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT time) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(time)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'local_authority_ons_district' AS column_name, 'string' AS dtype, CAST(COUNT(local_authority_ons_district) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(local_authority_ons_district)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(local_authority_ons_district)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT local_authority_ons_district) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(local_authority_ons_district)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'first_road_class' AS column_name, 'bigint' AS dtype, CAST(COUNT(first_road_class) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(first_road_class)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(first_road_class)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT first_road_class) AS BIGINT) AS nunique, CAST(8 * COUNT(first_road_class) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'road_type' AS column_name, 'bigint' AS dtype, CAST(COUNT(road_type) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(road_type)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(road_type)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT road_type) AS BIGINT) AS nunique, CAST(8 * COUNT(road_type) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'speed_limit' AS column_name, 'bigint' AS dtype, CAST(COUNT(speed_limit) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(speed_limit)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(speed_limit)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT speed_limit) AS BIGINT) AS nunique, CAST(8 * COUNT(speed_limit) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'junction_detail' AS column_name, 'bigint' AS dtype, CAST(COUNT(junction_detail) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(junction_detail)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(junction_detail)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT junction_detail) AS BIGINT) AS nunique, CAST(8 * COUNT(junction_detail) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'light_conditions' AS column_name, 'bigint' AS dtype, CAST(COUNT(light_conditions) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(light_conditions)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(light_conditions)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT light_conditions) AS BIGINT) AS nunique, CAST(8 * COUNT(light_conditions) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'weather_conditions' AS column_name, 'bigint' AS dtype, CAST(COUNT(weather_conditions) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(weather_conditions)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(weather_conditions)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT weather_conditions) AS BIGINT) AS nunique, CAST(8 * COUNT(weather_conditions) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'road_surface_conditions' AS column_name, 'bigint' AS dtype, CAST(COUNT(road_surface_conditions) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(road_surface_conditions)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(road_surface_conditions)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT road_surface_conditions) AS BIGINT) AS nunique, CAST(8 * COUNT(road_surface_conditions) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'urban_or_rural_area' AS column_name, 'bigint' AS dtype, CAST(COUNT(urban_or_rural_area) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(urban_or_rural_area)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(urban_or_rural_area)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT urban_or_rural_area) AS BIGINT) AS nunique, CAST(8 * COUNT(urban_or_rural_area) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'did_police_officer_attend_scene_of_accident' AS column_name, 'bigint' AS dtype, CAST(COUNT(did_police_officer_attend_scene_of_accident) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(did_police_officer_attend_scene_of_accident)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(did_police_officer_attend_scene_of_accident)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT did_police_officer_attend_scene_of_accident) AS BIGINT) AS nunique, CAST(8 * COUNT(did_police_officer_attend_scene_of_accident) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Collisions' AS table_name, 'lsoa_of_accident_location' AS column_name, 'string' AS dtype, CAST(COUNT(lsoa_of_accident_location) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(lsoa_of_accident_location)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(lsoa_of_accident_location)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT lsoa_of_accident_location) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(lsoa_of_accident_location)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_collisions UNION ALL SELECT 'Vehicles' AS table_name, 'collision_index' AS column_name, 'string' AS dtype, CAST(COUNT(collision_index) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_index)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_index)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_index) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(collision_index)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'collision_year' AS column_name, 'bigint' AS dtype, CAST(COUNT(collision_year) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_year)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_year)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_year) AS BIGINT) AS nunique, CAST(8 * COUNT(collision_year) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'vehicle_reference' AS column_name, 'bigint' AS dtype, CAST(COUNT(vehicle_reference) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(vehicle_reference)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(vehicle_reference)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT vehicle_reference) AS BIGINT) AS nunique, CAST(8 * COUNT(vehicle_reference) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'vehicle_type' AS column_name, 'bigint' AS dtype, CAST(COUNT(vehicle_type) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(vehicle_type)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(vehicle_type)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT vehicle_type) AS BIGINT) AS nunique, CAST(8 * COUNT(vehicle_type) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'towing_and_articulation' AS column_name, 'bigint' AS dtype, CAST(COUNT(towing_and_articulation) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(towing_and_articulation)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(towing_and_articulation)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT towing_and_articulation) AS BIGINT) AS nunique, CAST(8 * COUNT(towing_and_articulation) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'vehicle_manoeuvre' AS column_name, 'bigint' AS dtype, CAST(COUNT(vehicle_manoeuvre) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(vehicle_manoeuvre)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(vehicle_manoeuvre)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT vehicle_manoeuvre) AS BIGINT) AS nunique, CAST(8 * COUNT(vehicle_manoeuvre) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'journey_purpose_of_driver' AS column_name, 'bigint' AS dtype, CAST(COUNT(journey_purpose_of_driver) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(journey_purpose_of_driver)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(journey_purpose_of_driver)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT journey_purpose_of_driver) AS BIGINT) AS nunique, CAST(8 * COUNT(journey_purpose_of_driver) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'sex_of_driver' AS column_name, 'bigint' AS dtype, CAST(COUNT(sex_of_driver) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(sex_of_driver)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(sex_of_driver)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT sex_of_driver) AS BIGINT) AS nunique, CAST(8 * COUNT(sex_of_driver) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'age_of_driver' AS column_name, 'bigint' AS dtype, CAST(COUNT(age_of_driver) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(age_of_driver)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(age_of_driver)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT age_of_driver) AS BIGINT) AS nunique, CAST(8 * COUNT(age_of_driver) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'age_band_of_driver' AS column_name, 'bigint' AS dtype, CAST(COUNT(age_band_of_driver) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(age_band_of_driver)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(age_band_of_driver)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT age_band_of_driver) AS BIGINT) AS nunique, CAST(8 * COUNT(age_band_of_driver) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'engine_capacity_cc' AS column_name, 'bigint' AS dtype, CAST(COUNT(engine_capacity_cc) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(engine_capacity_cc)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(engine_capacity_cc)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT engine_capacity_cc) AS BIGINT) AS nunique, CAST(8 * COUNT(engine_capacity_cc) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'propulsion_code' AS column_name, 'bigint' AS dtype, CAST(COUNT(propulsion_code) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(propulsion_code)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(propulsion_code)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT propulsion_code) AS BIGINT) AS nunique, CAST(8 * COUNT(propulsion_code) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'age_of_vehicle' AS column_name, 'bigint' AS dtype, CAST(COUNT(age_of_vehicle) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(age_of_vehicle)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(age_of_vehicle)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT age_of_vehicle) AS BIGINT) AS nunique, CAST(8 * COUNT(age_of_vehicle) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'generic_make_model' AS column_name, 'string' AS dtype, CAST(COUNT(generic_make_model) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(generic_make_model)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(generic_make_model)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT generic_make_model) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(generic_make_model)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'driver_imd_decile' AS column_name, 'bigint' AS dtype, CAST(COUNT(driver_imd_decile) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(driver_imd_decile)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(driver_imd_decile)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT driver_imd_decile) AS BIGINT) AS nunique, CAST(8 * COUNT(driver_imd_decile) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Vehicles' AS table_name, 'lsoa_of_driver' AS column_name, 'string' AS dtype, CAST(COUNT(lsoa_of_driver) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(lsoa_of_driver)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(lsoa_of_driver)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT lsoa_of_driver) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(lsoa_of_driver)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_vehicles UNION ALL SELECT 'Casualties' AS table_name, 'collision_index' AS column_name, 'string' AS dtype, CAST(COUNT(collision_index) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_index)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_index)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_index) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(collision_index)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'collision_year' AS column_name, 'bigint' AS dtype, CAST(COUNT(collision_year) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_year)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(collision_year)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT collision_year) AS BIGINT) AS nunique, CAST(8 * COUNT(collision_year) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'vehicle_reference' AS column_name, 'bigint' AS dtype, CAST(COUNT(vehicle_reference) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(vehicle_reference)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(vehicle_reference)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT vehicle_reference) AS BIGINT) AS nunique, CAST(8 * COUNT(vehicle_reference) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_reference' AS column_name, 'bigint' AS dtype, CAST(COUNT(casualty_reference) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(casualty_reference)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(casualty_reference)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT casualty_reference) AS BIGINT) AS nunique, CAST(8 * COUNT(casualty_reference) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_class' AS column_name, 'bigint' AS dtype, CAST(COUNT(casualty_class) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(casualty_class)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(casualty_class)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT casualty_class) AS BIGINT) AS nunique, CAST(8 * COUNT(casualty_class) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'sex_of_casualty' AS column_name, 'bigint' AS dtype, CAST(COUNT(sex_of_casualty) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(sex_of_casualty)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(sex_of_casualty)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT sex_of_casualty) AS BIGINT) AS nunique, CAST(8 * COUNT(sex_of_casualty) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'age_of_casualty' AS column_name, 'bigint' AS dtype, CAST(COUNT(age_of_casualty) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(age_of_casualty)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(age_of_casualty)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT age_of_casualty) AS BIGINT) AS nunique, CAST(8 * COUNT(age_of_casualty) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'age_band_of_casualty' AS column_name, 'bigint' AS dtype, CAST(COUNT(age_band_of_casualty) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(age_band_of_casualty)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(age_band_of_casualty)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT age_band_of_casualty) AS BIGINT) AS nunique, CAST(8 * COUNT(age_band_of_casualty) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_severity' AS column_name, 'bigint' AS dtype, CAST(COUNT(casualty_severity) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(casualty_severity)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(casualty_severity)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT casualty_severity) AS BIGINT) AS nunique, CAST(8 * COUNT(casualty_severity) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'pedestrian_location' AS column_name, 'bigint' AS dtype, CAST(COUNT(pedestrian_location) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(pedestrian_location)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(pedestrian_location)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT pedestrian_location) AS BIGINT) AS nunique, CAST(8 * COUNT(pedestrian_location) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'car_passenger' AS column_name, 'bigint' AS dtype, CAST(COUNT(car_passenger) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(car_passenger)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(car_passenger)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT car_passenger) AS BIGINT) AS nunique, CAST(8 * COUNT(car_passenger) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_type' AS column_name, 'bigint' AS dtype, CAST(COUNT(casualty_type) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(casualty_type)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(casualty_type)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT casualty_type) AS BIGINT) AS nunique, CAST(8 * COUNT(casualty_type) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_home_area_type' AS column_name, 'bigint' AS dtype, CAST(COUNT(casualty_home_area_type) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(casualty_home_area_type)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(casualty_home_area_type)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT casualty_home_area_type) AS BIGINT) AS nunique, CAST(8 * COUNT(casualty_home_area_type) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'casualty_imd_decile' AS column_name, 'bigint' AS dtype, CAST(COUNT(casualty_imd_decile) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(casualty_imd_decile)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(casualty_imd_decile)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT casualty_imd_decile) AS BIGINT) AS nunique, CAST(8 * COUNT(casualty_imd_decile) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties UNION ALL SELECT 'Casualties' AS table_name, 'lsoa_of_casualty' AS column_name, 'string' AS dtype, CAST(COUNT(lsoa_of_casualty) AS BIGINT) AS non_null, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(lsoa_of_casualty)) / COUNT(*) END AS null_pct, CASE WHEN COUNT(*) > 0 THEN CAST((20000 * (COUNT(*) - COUNT(lsoa_of_casualty)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 END AS null_pct_2dp, CAST(COUNT(DISTINCT lsoa_of_casualty) AS BIGINT) AS nunique, CAST(COALESCE(SUM(strlen(lsoa_of_casualty)), 0) AS BIGINT) AS size_bytes, CAST(COUNT(*) AS BIGINT) AS rows FROM n_casualties) SELECT table_name, column_name, size_bytes, SUM(size_bytes) OVER (PARTITION BY table_name) / 1048576.0 AS table_mib FROM s
