WITH vo AS (SELECT *, row_number() OVER () AS _ord FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles)), co AS (SELECT *, row_number() OVER () AS _ord FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN casualty_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_reference END AS casualty_reference, CASE WHEN casualty_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_class END AS casualty_class, CASE WHEN sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_casualty END AS sex_of_casualty, CASE WHEN age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_casualty END AS age_of_casualty, CASE WHEN age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_casualty END AS age_band_of_casualty, CASE WHEN casualty_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_severity END AS casualty_severity, CASE WHEN pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE pedestrian_location END AS pedestrian_location, CASE WHEN car_passenger IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE car_passenger END AS car_passenger, CASE WHEN casualty_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_type END AS casualty_type, CASE WHEN casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_home_area_type END AS casualty_home_area_type, CASE WHEN casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_imd_decile END AS casualty_imd_decile) FROM casualties)), v AS (SELECT * EXCLUDE (_ord) REPLACE (CAST(vehicle_reference AS VARCHAR) AS vehicle_reference) FROM (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, vehicle_reference ORDER BY _ord) AS _rk FROM vo) WHERE _rk = 1)), c AS (SELECT * EXCLUDE (_ord) REPLACE (CAST(vehicle_reference AS VARCHAR) AS vehicle_reference, CAST(casualty_reference AS VARCHAR) AS casualty_reference) FROM (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, vehicle_reference, casualty_reference ORDER BY _ord) AS _rk FROM co) WHERE _rk = 1)),
va AS (SELECT collision_index, COUNT(DISTINCT COALESCE(vehicle_reference, '<null>')) AS n FROM v GROUP BY collision_index),
ca AS (SELECT collision_index, COUNT(DISTINCT COALESCE(casualty_reference, '<null>')) AS n FROM c GROUP BY collision_index)
SELECT COALESCE(va.collision_index, ca.collision_index) AS collision_index, CAST(COALESCE(va.n, 0) AS BIGINT) AS vehicles, CAST(COALESCE(ca.n, 0) AS BIGINT) AS casualties
FROM va FULL OUTER JOIN ca ON va.collision_index IS NOT DISTINCT FROM ca.collision_index
