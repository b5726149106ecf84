SELECT 'Collisions' AS table_name, CAST(COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL) + COUNT(*) FILTER (WHERE collision_ref_no IS NULL) + COUNT(*) FILTER (WHERE longitude IS NULL) + COUNT(*) FILTER (WHERE latitude IS NULL) + COUNT(*) FILTER (WHERE police_force IS NULL) + COUNT(*) FILTER (WHERE collision_severity IS NULL) + COUNT(*) FILTER (WHERE number_of_vehicles IS NULL) + COUNT(*) FILTER (WHERE number_of_casualties IS NULL) + COUNT(*) FILTER (WHERE date IS NULL) + COUNT(*) FILTER (WHERE day_of_week IS NULL) + COUNT(*) FILTER (WHERE time IS NULL) + COUNT(*) FILTER (WHERE local_authority_ons_district IS NULL) + COUNT(*) FILTER (WHERE first_road_class IS NULL) + COUNT(*) FILTER (WHERE road_type IS NULL) + COUNT(*) FILTER (WHERE speed_limit IS NULL) + COUNT(*) FILTER (WHERE junction_detail IS NULL) + COUNT(*) FILTER (WHERE light_conditions IS NULL) + COUNT(*) FILTER (WHERE weather_conditions IS NULL) + COUNT(*) FILTER (WHERE road_surface_conditions IS NULL) + COUNT(*) FILTER (WHERE urban_or_rural_area IS NULL) + COUNT(*) FILTER (WHERE did_police_officer_attend_scene_of_accident IS NULL) + COUNT(*) FILTER (WHERE lsoa_of_accident_location IS NULL) AS BIGINT) AS nulls_before, CAST(COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL OR collision_year IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE collision_ref_no IS NULL) + COUNT(*) FILTER (WHERE longitude IS NULL) + COUNT(*) FILTER (WHERE latitude IS NULL) + COUNT(*) FILTER (WHERE police_force IS NULL OR police_force IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE collision_severity IS NULL OR collision_severity IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE number_of_vehicles IS NULL OR number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE number_of_casualties IS NULL OR number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE date IS NULL) + COUNT(*) FILTER (WHERE day_of_week IS NULL OR day_of_week IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE time IS NULL) + COUNT(*) FILTER (WHERE local_authority_ons_district IS NULL) + COUNT(*) FILTER (WHERE first_road_class IS NULL OR first_road_class IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE road_type IS NULL OR road_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE speed_limit IS NULL OR speed_limit IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE junction_detail IS NULL OR junction_detail IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE light_conditions IS NULL OR light_conditions IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE weather_conditions IS NULL OR weather_conditions IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE road_surface_conditions IS NULL OR road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE urban_or_rural_area IS NULL OR urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE did_police_officer_attend_scene_of_accident IS NULL OR did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE lsoa_of_accident_location IS NULL) AS BIGINT) AS nulls_after, CAST((COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL OR collision_year IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE collision_ref_no IS NULL) + COUNT(*) FILTER (WHERE longitude IS NULL) + COUNT(*) FILTER (WHERE latitude IS NULL) + COUNT(*) FILTER (WHERE police_force IS NULL OR police_force IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE collision_severity IS NULL OR collision_severity IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE number_of_vehicles IS NULL OR number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE number_of_casualties IS NULL OR number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE date IS NULL) + COUNT(*) FILTER (WHERE day_of_week IS NULL OR day_of_week IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE time IS NULL) + COUNT(*) FILTER (WHERE local_authority_ons_district IS NULL) + COUNT(*) FILTER (WHERE first_road_class IS NULL OR first_road_class IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE road_type IS NULL OR road_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE speed_limit IS NULL OR speed_limit IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE junction_detail IS NULL OR junction_detail IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE light_conditions IS NULL OR light_conditions IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE weather_conditions IS NULL OR weather_conditions IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE road_surface_conditions IS NULL OR road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE urban_or_rural_area IS NULL OR urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE did_police_officer_attend_scene_of_accident IS NULL OR did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE lsoa_of_accident_location IS NULL)) - (COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL) + COUNT(*) FILTER (WHERE collision_ref_no IS NULL) + COUNT(*) FILTER (WHERE longitude IS NULL) + COUNT(*) FILTER (WHERE latitude IS NULL) + COUNT(*) FILTER (WHERE police_force IS NULL) + COUNT(*) FILTER (WHERE collision_severity IS NULL) + COUNT(*) FILTER (WHERE number_of_vehicles IS NULL) + COUNT(*) FILTER (WHERE number_of_casualties IS NULL) + COUNT(*) FILTER (WHERE date IS NULL) + COUNT(*) FILTER (WHERE day_of_week IS NULL) + COUNT(*) FILTER (WHERE time IS NULL) + COUNT(*) FILTER (WHERE local_authority_ons_district IS NULL) + COUNT(*) FILTER (WHERE first_road_class IS NULL) + COUNT(*) FILTER (WHERE road_type IS NULL) + COUNT(*) FILTER (WHERE speed_limit IS NULL) + COUNT(*) FILTER (WHERE junction_detail IS NULL) + COUNT(*) FILTER (WHERE light_conditions IS NULL) + COUNT(*) FILTER (WHERE weather_conditions IS NULL) + COUNT(*) FILTER (WHERE road_surface_conditions IS NULL) + COUNT(*) FILTER (WHERE urban_or_rural_area IS NULL) + COUNT(*) FILTER (WHERE did_police_officer_attend_scene_of_accident IS NULL) + COUNT(*) FILTER (WHERE lsoa_of_accident_location IS NULL)) AS BIGINT) AS new_nulls FROM collisions
UNION ALL SELECT 'Vehicles' AS table_name, CAST(COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL) + COUNT(*) FILTER (WHERE vehicle_type IS NULL) + COUNT(*) FILTER (WHERE towing_and_articulation IS NULL) + COUNT(*) FILTER (WHERE vehicle_manoeuvre IS NULL) + COUNT(*) FILTER (WHERE journey_purpose_of_driver IS NULL) + COUNT(*) FILTER (WHERE sex_of_driver IS NULL) + COUNT(*) FILTER (WHERE age_of_driver IS NULL) + COUNT(*) FILTER (WHERE age_band_of_driver IS NULL) + COUNT(*) FILTER (WHERE engine_capacity_cc IS NULL) + COUNT(*) FILTER (WHERE propulsion_code IS NULL) + COUNT(*) FILTER (WHERE age_of_vehicle IS NULL) + COUNT(*) FILTER (WHERE generic_make_model IS NULL) + COUNT(*) FILTER (WHERE driver_imd_decile IS NULL) + COUNT(*) FILTER (WHERE lsoa_of_driver IS NULL) AS BIGINT) AS nulls_before, CAST(COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL OR collision_year IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL OR vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_type IS NULL OR vehicle_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE towing_and_articulation IS NULL OR towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_manoeuvre IS NULL OR vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE journey_purpose_of_driver IS NULL OR journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE sex_of_driver IS NULL OR sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_of_driver IS NULL OR age_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_band_of_driver IS NULL OR age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE engine_capacity_cc IS NULL OR engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE propulsion_code IS NULL OR propulsion_code IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_of_vehicle IS NULL OR age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE generic_make_model IS NULL) + COUNT(*) FILTER (WHERE driver_imd_decile IS NULL OR driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE lsoa_of_driver IS NULL) AS BIGINT) AS nulls_after, CAST((COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL OR collision_year IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL OR vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_type IS NULL OR vehicle_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE towing_and_articulation IS NULL OR towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_manoeuvre IS NULL OR vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE journey_purpose_of_driver IS NULL OR journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE sex_of_driver IS NULL OR sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_of_driver IS NULL OR age_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_band_of_driver IS NULL OR age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE engine_capacity_cc IS NULL OR engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE propulsion_code IS NULL OR propulsion_code IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_of_vehicle IS NULL OR age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE generic_make_model IS NULL) + COUNT(*) FILTER (WHERE driver_imd_decile IS NULL OR driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE lsoa_of_driver IS NULL)) - (COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL) + COUNT(*) FILTER (WHERE vehicle_type IS NULL) + COUNT(*) FILTER (WHERE towing_and_articulation IS NULL) + COUNT(*) FILTER (WHERE vehicle_manoeuvre IS NULL) + COUNT(*) FILTER (WHERE journey_purpose_of_driver IS NULL) + COUNT(*) FILTER (WHERE sex_of_driver IS NULL) + COUNT(*) FILTER (WHERE age_of_driver IS NULL) + COUNT(*) FILTER (WHERE age_band_of_driver IS NULL) + COUNT(*) FILTER (WHERE engine_capacity_cc IS NULL) + COUNT(*) FILTER (WHERE propulsion_code IS NULL) + COUNT(*) FILTER (WHERE age_of_vehicle IS NULL) + COUNT(*) FILTER (WHERE generic_make_model IS NULL) + COUNT(*) FILTER (WHERE driver_imd_decile IS NULL) + COUNT(*) FILTER (WHERE lsoa_of_driver IS NULL)) AS BIGINT) AS new_nulls FROM vehicles
UNION ALL SELECT 'Casualties' AS table_name, CAST(COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL) + COUNT(*) FILTER (WHERE casualty_reference IS NULL) + COUNT(*) FILTER (WHERE casualty_class IS NULL) + COUNT(*) FILTER (WHERE sex_of_casualty IS NULL) + COUNT(*) FILTER (WHERE age_of_casualty IS NULL) + COUNT(*) FILTER (WHERE age_band_of_casualty IS NULL) + COUNT(*) FILTER (WHERE casualty_severity IS NULL) + COUNT(*) FILTER (WHERE pedestrian_location IS NULL) + COUNT(*) FILTER (WHERE car_passenger IS NULL) + COUNT(*) FILTER (WHERE casualty_type IS NULL) + COUNT(*) FILTER (WHERE casualty_home_area_type IS NULL) + COUNT(*) FILTER (WHERE casualty_imd_decile IS NULL) + COUNT(*) FILTER (WHERE lsoa_of_casualty IS NULL) AS BIGINT) AS nulls_before, CAST(COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL OR collision_year IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL OR vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_reference IS NULL OR casualty_reference IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_class IS NULL OR casualty_class IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE sex_of_casualty IS NULL OR sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_of_casualty IS NULL OR age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_band_of_casualty IS NULL OR age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_severity IS NULL OR casualty_severity IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE pedestrian_location IS NULL OR pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE car_passenger IS NULL OR car_passenger IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_type IS NULL OR casualty_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_home_area_type IS NULL OR casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_imd_decile IS NULL OR casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE lsoa_of_casualty IS NULL) AS BIGINT) AS nulls_after, CAST((COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL OR collision_year IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL OR vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_reference IS NULL OR casualty_reference IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_class IS NULL OR casualty_class IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE sex_of_casualty IS NULL OR sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_of_casualty IS NULL OR age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE age_band_of_casualty IS NULL OR age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_severity IS NULL OR casualty_severity IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE pedestrian_location IS NULL OR pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE car_passenger IS NULL OR car_passenger IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_type IS NULL OR casualty_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_home_area_type IS NULL OR casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE casualty_imd_decile IS NULL OR casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999)) + COUNT(*) FILTER (WHERE lsoa_of_casualty IS NULL)) - (COUNT(*) FILTER (WHERE collision_index IS NULL) + COUNT(*) FILTER (WHERE collision_year IS NULL) + COUNT(*) FILTER (WHERE vehicle_reference IS NULL) + COUNT(*) FILTER (WHERE casualty_reference IS NULL) + COUNT(*) FILTER (WHERE casualty_class IS NULL) + COUNT(*) FILTER (WHERE sex_of_casualty IS NULL) + COUNT(*) FILTER (WHERE age_of_casualty IS NULL) + COUNT(*) FILTER (WHERE age_band_of_casualty IS NULL) + COUNT(*) FILTER (WHERE casualty_severity IS NULL) + COUNT(*) FILTER (WHERE pedestrian_location IS NULL) + COUNT(*) FILTER (WHERE car_passenger IS NULL) + COUNT(*) FILTER (WHERE casualty_type IS NULL) + COUNT(*) FILTER (WHERE casualty_home_area_type IS NULL) + COUNT(*) FILTER (WHERE casualty_imd_decile IS NULL) + COUNT(*) FILTER (WHERE lsoa_of_casualty IS NULL)) AS BIGINT) AS new_nulls FROM casualties
