SELECT 'vehicles' AS table_name, collision_index, vehicle_reference, CAST(NULL AS BIGINT) AS casualty_reference, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT v) AS BIGINT) AS versions FROM vehicles v GROUP BY collision_index, vehicle_reference HAVING COUNT(*) > 1
UNION ALL SELECT 'casualties', collision_index, vehicle_reference, casualty_reference, CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT c) AS BIGINT) FROM casualties c GROUP BY collision_index, vehicle_reference, casualty_reference HAVING COUNT(*) > 1
