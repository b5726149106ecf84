WITH RECURSIVE cells AS (SELECT CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cell_row, CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cell_col FROM (SELECT * REPLACE (CASE WHEN speed_limit IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80) THEN speed_limit END AS speed_limit) FROM (SELECT * REPLACE (CASE WHEN collision_year IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_year END AS collision_year, CASE WHEN police_force IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE police_force END AS police_force, CASE WHEN collision_severity IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE collision_severity END AS collision_severity, CASE WHEN number_of_vehicles IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_vehicles END AS number_of_vehicles, CASE WHEN number_of_casualties IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE number_of_casualties END AS number_of_casualties, CASE WHEN day_of_week IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE day_of_week END AS day_of_week, CASE WHEN first_road_class IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE first_road_class END AS first_road_class, CASE WHEN road_type IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_type END AS road_type, CASE WHEN speed_limit IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE speed_limit END AS speed_limit, CASE WHEN junction_detail IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE junction_detail END AS junction_detail, CASE WHEN light_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE light_conditions END AS light_conditions, CASE WHEN weather_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE weather_conditions END AS weather_conditions, CASE WHEN road_surface_conditions IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE road_surface_conditions END AS road_surface_conditions, CASE WHEN urban_or_rural_area IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE urban_or_rural_area END AS urban_or_rural_area, CASE WHEN did_police_officer_attend_scene_of_accident IN (-1, 97, 98, 99, 997, 998, 999) THEN NULL ELSE did_police_officer_attend_scene_of_accident END AS did_police_officer_attend_scene_of_accident) FROM collisions) WHERE (latitude IS NULL OR longitude IS NULL OR (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8))) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
g AS (SELECT cell_row, cell_col, COUNT(*) AS collisions FROM cells GROUP BY ALL),
dense AS (SELECT cell_row, cell_col, collisions FROM g WHERE collisions >= greatest(2.0, 3.0 * (SELECT AVG(collisions) FROM g))),
reach(cell_row, cell_col, r, c) AS (
  SELECT cell_row, cell_col, cell_row, cell_col FROM dense
  UNION
  SELECT reach.cell_row, reach.cell_col, d.cell_row, d.cell_col FROM reach JOIN dense d ON abs(d.cell_row - reach.r) <= 1 AND abs(d.cell_col - reach.c) <= 1),
lab AS (SELECT cell_row, cell_col, MIN(r) AS area_row FROM reach GROUP BY ALL),
lab2 AS (SELECT l.cell_row, l.cell_col, l.area_row, MIN(x.c) AS area_col FROM lab l JOIN reach x ON x.cell_row = l.cell_row AND x.cell_col = l.cell_col AND x.r = l.area_row GROUP BY ALL)
SELECT d.cell_row, d.cell_col, CAST(d.collisions AS BIGINT) AS collisions, l.area_row, l.area_col,
  CAST(COUNT(*) OVER (PARTITION BY l.area_row, l.area_col) AS BIGINT) AS area_cells
FROM dense d JOIN lab2 l ON d.cell_row = l.cell_row AND d.cell_col = l.cell_col
