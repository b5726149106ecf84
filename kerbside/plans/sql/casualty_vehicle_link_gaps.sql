SELECT c.collision_index, c.vehicle_reference, c.casualty_reference FROM casualties c
WHERE c.collision_index IN (SELECT collision_index FROM collisions)
AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.collision_index IS NOT DISTINCT FROM c.collision_index AND v.vehicle_reference IS NOT DISTINCT FROM c.vehicle_reference)
