SELECT 'collisions' AS table_name, collision_index, CAST(NULL AS BIGINT) AS vehicle_reference, CAST(COUNT(*) AS BIGINT) AS rows FROM collisions GROUP BY collision_index HAVING COUNT(*) > 1
UNION ALL SELECT 'vehicles', collision_index, vehicle_reference, CAST(COUNT(*) AS BIGINT) FROM vehicles GROUP BY collision_index, vehicle_reference HAVING COUNT(*) > 1
