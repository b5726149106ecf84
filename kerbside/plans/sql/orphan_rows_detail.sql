SELECT 'vehicles' AS table_name, collision_index, vehicle_reference, CAST(NULL AS BIGINT) AS casualty_reference FROM vehicles v WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.collision_index IS NOT DISTINCT FROM v.collision_index)
UNION ALL SELECT 'casualties', collision_index, vehicle_reference, casualty_reference FROM casualties v WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.collision_index IS NOT DISTINCT FROM v.collision_index)
