SELECT 'Collisions' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(23 AS BIGINT) AS cols FROM collisions
UNION ALL SELECT 'Vehicles', CAST(COUNT(*) AS BIGINT), CAST(16 AS BIGINT) FROM vehicles
UNION ALL SELECT 'Casualties', CAST(COUNT(*) AS BIGINT), CAST(15 AS BIGINT) FROM casualties
