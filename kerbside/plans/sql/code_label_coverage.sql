WITH cells AS (SELECT 'collisions' AS table_name, 'collision_year' AS field_name, collision_year AS code FROM collisions WHERE collision_year IS NOT NULL AND 'collision_year' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'police_force' AS field_name, police_force AS code FROM collisions WHERE police_force IS NOT NULL AND 'police_force' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'collision_severity' AS field_name, collision_severity AS code FROM collisions WHERE collision_severity IS NOT NULL AND 'collision_severity' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'number_of_vehicles' AS field_name, number_of_vehicles AS code FROM collisions WHERE number_of_vehicles IS NOT NULL AND 'number_of_vehicles' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'number_of_casualties' AS field_name, number_of_casualties AS code FROM collisions WHERE number_of_casualties IS NOT NULL AND 'number_of_casualties' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'day_of_week' AS field_name, day_of_week AS code FROM collisions WHERE day_of_week IS NOT NULL AND 'day_of_week' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'first_road_class' AS field_name, first_road_class AS code FROM collisions WHERE first_road_class IS NOT NULL AND 'first_road_class' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'road_type' AS field_name, road_type AS code FROM collisions WHERE road_type IS NOT NULL AND 'road_type' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'speed_limit' AS field_name, speed_limit AS code FROM collisions WHERE speed_limit IS NOT NULL AND 'speed_limit' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'junction_detail' AS field_name, junction_detail AS code FROM collisions WHERE junction_detail IS NOT NULL AND 'junction_detail' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'light_conditions' AS field_name, light_conditions AS code FROM collisions WHERE light_conditions IS NOT NULL AND 'light_conditions' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'weather_conditions' AS field_name, weather_conditions AS code FROM collisions WHERE weather_conditions IS NOT NULL AND 'weather_conditions' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'road_surface_conditions' AS field_name, road_surface_conditions AS code FROM collisions WHERE road_surface_conditions IS NOT NULL AND 'road_surface_conditions' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'urban_or_rural_area' AS field_name, urban_or_rural_area AS code FROM collisions WHERE urban_or_rural_area IS NOT NULL AND 'urban_or_rural_area' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'collisions' AS table_name, 'did_police_officer_attend_scene_of_accident' AS field_name, did_police_officer_attend_scene_of_accident AS code FROM collisions WHERE did_police_officer_attend_scene_of_accident IS NOT NULL AND 'did_police_officer_attend_scene_of_accident' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'collision_year' AS field_name, collision_year AS code FROM vehicles WHERE collision_year IS NOT NULL AND 'collision_year' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'vehicle_reference' AS field_name, vehicle_reference AS code FROM vehicles WHERE vehicle_reference IS NOT NULL AND 'vehicle_reference' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'vehicle_type' AS field_name, vehicle_type AS code FROM vehicles WHERE vehicle_type IS NOT NULL AND 'vehicle_type' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'towing_and_articulation' AS field_name, towing_and_articulation AS code FROM vehicles WHERE towing_and_articulation IS NOT NULL AND 'towing_and_articulation' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'vehicle_manoeuvre' AS field_name, vehicle_manoeuvre AS code FROM vehicles WHERE vehicle_manoeuvre IS NOT NULL AND 'vehicle_manoeuvre' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'journey_purpose_of_driver' AS field_name, journey_purpose_of_driver AS code FROM vehicles WHERE journey_purpose_of_driver IS NOT NULL AND 'journey_purpose_of_driver' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'sex_of_driver' AS field_name, sex_of_driver AS code FROM vehicles WHERE sex_of_driver IS NOT NULL AND 'sex_of_driver' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'age_of_driver' AS field_name, age_of_driver AS code FROM vehicles WHERE age_of_driver IS NOT NULL AND 'age_of_driver' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'age_band_of_driver' AS field_name, age_band_of_driver AS code FROM vehicles WHERE age_band_of_driver IS NOT NULL AND 'age_band_of_driver' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'engine_capacity_cc' AS field_name, engine_capacity_cc AS code FROM vehicles WHERE engine_capacity_cc IS NOT NULL AND 'engine_capacity_cc' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'propulsion_code' AS field_name, propulsion_code AS code FROM vehicles WHERE propulsion_code IS NOT NULL AND 'propulsion_code' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'age_of_vehicle' AS field_name, age_of_vehicle AS code FROM vehicles WHERE age_of_vehicle IS NOT NULL AND 'age_of_vehicle' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'vehicles' AS table_name, 'driver_imd_decile' AS field_name, driver_imd_decile AS code FROM vehicles WHERE driver_imd_decile IS NOT NULL AND 'driver_imd_decile' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'collision_year' AS field_name, collision_year AS code FROM casualties WHERE collision_year IS NOT NULL AND 'collision_year' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'vehicle_reference' AS field_name, vehicle_reference AS code FROM casualties WHERE vehicle_reference IS NOT NULL AND 'vehicle_reference' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'casualty_reference' AS field_name, casualty_reference AS code FROM casualties WHERE casualty_reference IS NOT NULL AND 'casualty_reference' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'casualty_class' AS field_name, casualty_class AS code FROM casualties WHERE casualty_class IS NOT NULL AND 'casualty_class' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'sex_of_casualty' AS field_name, sex_of_casualty AS code FROM casualties WHERE sex_of_casualty IS NOT NULL AND 'sex_of_casualty' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'age_of_casualty' AS field_name, age_of_casualty AS code FROM casualties WHERE age_of_casualty IS NOT NULL AND 'age_of_casualty' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'age_band_of_casualty' AS field_name, age_band_of_casualty AS code FROM casualties WHERE age_band_of_casualty IS NOT NULL AND 'age_band_of_casualty' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'casualty_severity' AS field_name, casualty_severity AS code FROM casualties WHERE casualty_severity IS NOT NULL AND 'casualty_severity' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'pedestrian_location' AS field_name, pedestrian_location AS code FROM casualties WHERE pedestrian_location IS NOT NULL AND 'pedestrian_location' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'car_passenger' AS field_name, car_passenger AS code FROM casualties WHERE car_passenger IS NOT NULL AND 'car_passenger' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'casualty_type' AS field_name, casualty_type AS code FROM casualties WHERE casualty_type IS NOT NULL AND 'casualty_type' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'casualty_home_area_type' AS field_name, casualty_home_area_type AS code FROM casualties WHERE casualty_home_area_type IS NOT NULL AND 'casualty_home_area_type' IN (SELECT field_name FROM code_labels) UNION ALL SELECT 'casualties' AS table_name, 'casualty_imd_decile' AS field_name, casualty_imd_decile AS code FROM casualties WHERE casualty_imd_decile IS NOT NULL AND 'casualty_imd_decile' IN (SELECT field_name FROM code_labels))
SELECT table_name, field_name, CAST(code AS BIGINT) AS code, CAST(COUNT(*) AS BIGINT) AS rows FROM cells
WHERE NOT EXISTS (SELECT 1 FROM code_labels l WHERE l.field_name = cells.field_name AND l.code = cells.code) GROUP BY table_name, field_name, code
