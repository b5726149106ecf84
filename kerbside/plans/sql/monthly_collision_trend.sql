WITH d AS (SELECT date_trunc('month', CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(date, '%d/%m/%Y')::DATE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END) AS month, number_of_casualties FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions)),
g AS (SELECT month, COUNT(*) AS collisions, COALESCE(SUM(number_of_casualties), 0) AS casualties FROM d WHERE month IS NOT NULL GROUP BY month),
s AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM g),
f AS (SELECT s.month, CAST(COALESCE(g.collisions, 0) AS BIGINT) AS collisions, CAST(COALESCE(g.casualties, 0) AS BIGINT) AS casualties FROM s LEFT JOIN g ON s.month = g.month)
SELECT month, collisions, casualties, CAST(SUM(collisions) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_12m FROM f
