WITH l AS (SELECT field_name, code, MIN(trim(label)) AS label FROM code_labels GROUP BY field_name, code)
SELECT c.collision_index, (SELECT label FROM l WHERE l.field_name = 'collision_severity' AND l.code = c.collision_severity) AS collision_severity_label, (SELECT label FROM l WHERE l.field_name = 'day_of_week' AND l.code = c.day_of_week) AS day_of_week_label, (SELECT label FROM l WHERE l.field_name = 'road_type' AND l.code = c.road_type) AS road_type_label, (SELECT label FROM l WHERE l.field_name = 'speed_limit' AND l.code = c.speed_limit) AS speed_limit_label, (SELECT label FROM l WHERE l.field_name = 'light_conditions' AND l.code = c.light_conditions) AS light_conditions_label, (SELECT label FROM l WHERE l.field_name = 'weather_conditions' AND l.code = c.weather_conditions) AS weather_conditions_label, (SELECT label FROM l WHERE l.field_name = 'road_surface_conditions' AND l.code = c.road_surface_conditions) AS road_surface_conditions_label, (SELECT label FROM l WHERE l.field_name = 'urban_or_rural_area' AND l.code = c.urban_or_rural_area) AS urban_or_rural_area_label FROM collisions c
