SELECT 'Vehicles' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM vehicles v WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.collision_index IS NOT DISTINCT FROM v.collision_index)) AS missing_fk UNION ALL SELECT 'Casualties', (SELECT CAST(COUNT(*) AS BIGINT) FROM casualties v WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.collision_index IS NOT DISTINCT FROM v.collision_index))
