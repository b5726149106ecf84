WITH c AS (SELECT collision_index, CASE WHEN collision_severity NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN collision_severity END AS collision_severity FROM collisions),
v AS (SELECT collision_index,
  CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END AS vehicle_reference,
  CASE WHEN age_of_vehicle NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN age_of_vehicle END AS age_of_vehicle
  FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, CASE WHEN vehicle_reference NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN vehicle_reference END ORDER BY o) AS k FROM (SELECT *, row_number() OVER () AS o FROM vehicles)) WHERE k = 1)
SELECT CASE WHEN age_of_vehicle BETWEEN 0 AND 80 THEN age_of_vehicle - age_of_vehicle % 5 END AS age_from, count(*) AS vehicles, count(DISTINCT collision_index) AS collisions,
  count(DISTINCT collision_index) FILTER (WHERE collision_severity IN (1, 2)) AS ksi,
  count(DISTINCT collision_index) FILTER (WHERE collision_severity IN (1, 2)) / count(DISTINCT collision_index) AS ksi_share
FROM v JOIN c USING (collision_index) GROUP BY age_from
