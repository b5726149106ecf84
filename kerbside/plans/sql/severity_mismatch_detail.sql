WITH c AS (SELECT collision_index, CASE WHEN collision_severity NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN collision_severity END AS collision_severity FROM collisions),
k AS (SELECT collision_index,
  CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END AS vehicle_reference,
  CASE WHEN casualty_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_reference END AS casualty_reference,
  CASE WHEN casualty_severity NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_severity END AS casualty_severity
  FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END, CASE WHEN casualty_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN casualty_reference END ORDER BY o) AS k FROM (SELECT *, row_number() OVER () AS o FROM casualties)) WHERE k = 1)
SELECT collision_index, any_value(collision_severity) AS collision_severity, min(casualty_severity) AS worst_casualty_severity FROM c JOIN k USING (collision_index)
GROUP BY collision_index HAVING min(casualty_severity) IS NOT NULL AND any_value(collision_severity) IS DISTINCT FROM min(casualty_severity)
