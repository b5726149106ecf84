SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN vehicle_reference IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_reference END AS vehicle_reference, CASE WHEN vehicle_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_type END AS vehicle_type, CASE WHEN towing_and_articulation IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE towing_and_articulation END AS towing_and_articulation, CASE WHEN vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE vehicle_manoeuvre END AS vehicle_manoeuvre, CASE WHEN journey_purpose_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE journey_purpose_of_driver END AS journey_purpose_of_driver, CASE WHEN sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE sex_of_driver END AS sex_of_driver, CASE WHEN age_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_driver END AS age_of_driver, CASE WHEN age_band_of_driver IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_band_of_driver END AS age_band_of_driver, CASE WHEN engine_capacity_cc IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE engine_capacity_cc END AS engine_capacity_cc, CASE WHEN propulsion_code IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE propulsion_code END AS propulsion_code, CASE WHEN age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE age_of_vehicle END AS age_of_vehicle, CASE WHEN driver_imd_decile IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE driver_imd_decile END AS driver_imd_decile) FROM vehicles
