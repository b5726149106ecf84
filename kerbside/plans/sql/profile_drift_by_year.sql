WITH r_a AS (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM (SELECT * FROM collisions WHERE collision_year = 2022)), r_b AS (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM (SELECT * FROM collisions WHERE collision_year = 2023)), a AS (SELECT 'collision_index' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_index)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_index) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'collision_year' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_year)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_year) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'collision_ref_no' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_ref_no)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_ref_no) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'longitude' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(longitude)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT longitude) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'latitude' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(latitude)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT latitude) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'police_force' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(police_force)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT police_force) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'collision_severity' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_severity)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_severity) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'number_of_vehicles' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(number_of_vehicles)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT number_of_vehicles) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'number_of_casualties' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(number_of_casualties)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT number_of_casualties) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'date' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(date)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT date) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'day_of_week' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(day_of_week)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT day_of_week) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'time' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(time)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT time) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'local_authority_ons_district' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(local_authority_ons_district)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT local_authority_ons_district) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'first_road_class' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(first_road_class)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT first_road_class) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'road_type' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(road_type)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT road_type) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'speed_limit' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(speed_limit)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT speed_limit) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'junction_detail' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(junction_detail)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT junction_detail) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'light_conditions' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(light_conditions)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT light_conditions) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'weather_conditions' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(weather_conditions)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT weather_conditions) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'road_surface_conditions' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(road_surface_conditions)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT road_surface_conditions) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'urban_or_rural_area' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(urban_or_rural_area)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT urban_or_rural_area) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'did_police_officer_attend_scene_of_accident' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(did_police_officer_attend_scene_of_accident)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT did_police_officer_attend_scene_of_accident) AS BIGINT) AS nunique FROM r_a UNION ALL SELECT 'lsoa_of_accident_location' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(lsoa_of_accident_location)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT lsoa_of_accident_location) AS BIGINT) AS nunique FROM r_a), b AS (SELECT 'collision_index' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_index)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_index) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'collision_year' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_year)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_year) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'collision_ref_no' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_ref_no)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_ref_no) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'longitude' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(longitude)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT longitude) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'latitude' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(latitude)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT latitude) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'police_force' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(police_force)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT police_force) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'collision_severity' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(collision_severity)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT collision_severity) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'number_of_vehicles' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(number_of_vehicles)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT number_of_vehicles) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'number_of_casualties' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(number_of_casualties)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT number_of_casualties) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'date' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(date)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT date) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'day_of_week' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(day_of_week)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT day_of_week) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'time' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(time)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT time) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'local_authority_ons_district' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(local_authority_ons_district)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT local_authority_ons_district) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'first_road_class' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(first_road_class)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT first_road_class) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'road_type' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(road_type)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT road_type) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'speed_limit' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(speed_limit)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT speed_limit) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'junction_detail' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(junction_detail)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT junction_detail) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'light_conditions' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(light_conditions)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT light_conditions) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'weather_conditions' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(weather_conditions)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT weather_conditions) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'road_surface_conditions' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(road_surface_conditions)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT road_surface_conditions) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'urban_or_rural_area' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(urban_or_rural_area)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT urban_or_rural_area) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'did_police_officer_attend_scene_of_accident' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(did_police_officer_attend_scene_of_accident)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT did_police_officer_attend_scene_of_accident) AS BIGINT) AS nunique FROM r_b UNION ALL SELECT 'lsoa_of_accident_location' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(lsoa_of_accident_location)) / COUNT(*) END AS null_pct, CAST(COUNT(DISTINCT lsoa_of_accident_location) AS BIGINT) AS nunique FROM r_b)
SELECT a.column_name, a.null_pct AS null_pct_a, b.null_pct AS null_pct_b, a.nunique AS nunique_a, b.nunique AS nunique_b, b.null_pct - a.null_pct AS null_pct_delta FROM a JOIN b ON a.column_name = b.column_name
