WITH co AS (SELECT *, row_number() OVER () AS _ord FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN casualty_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_reference END AS casualty_reference, CASE WHEN casualty_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_class END AS casualty_class, CASE WHEN sex_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_casualty END AS sex_of_casualty, CASE WHEN age_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_casualty END AS age_of_casualty, CASE WHEN age_band_of_casualty IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_casualty END AS age_band_of_casualty, CASE WHEN casualty_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_severity END AS casualty_severity, CASE WHEN pedestrian_location IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE pedestrian_location END AS pedestrian_location, CASE WHEN car_passenger IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE car_passenger END AS car_passenger, CASE WHEN casualty_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_type END AS casualty_type, CASE WHEN casualty_home_area_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_home_area_type END AS casualty_home_area_type, CASE WHEN casualty_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE casualty_imd_decile END AS casualty_imd_decile) FROM casualties)), k AS (SELECT * FROM (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, vehicle_reference, casualty_reference ORDER BY _ord) AS _rk FROM co) WHERE _rk = 1)) SELECT collision_year, age_band_of_casualty, casualty_severity, CAST(COUNT(*) AS BIGINT) AS casualties FROM k GROUP BY ALL
