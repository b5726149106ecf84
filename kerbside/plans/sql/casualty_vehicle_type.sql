WITH o AS (SELECT *, row_number() OVER () AS _ord FROM vehicles), v AS (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, vehicle_reference ORDER BY _ord) AS _rk FROM o) WHERE _rk = 1) SELECT c.*, v.vehicle_type FROM casualties c LEFT JOIN v ON c.collision_index IS NOT DISTINCT FROM v.collision_index AND c.vehicle_reference IS NOT DISTINCT FROM v.vehicle_reference
