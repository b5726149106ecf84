WITH o AS (SELECT *, row_number() OVER () AS _ord FROM casualties) SELECT * EXCLUDE (_ord) FROM (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, vehicle_reference, casualty_reference ORDER BY _ord) AS _rk FROM o) WHERE _rk = 1)
