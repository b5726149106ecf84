WITH c AS (SELECT collision_index, CASE WHEN collision_year NOT IN (-1, 97, 98, 99, 997, 998, 999) THEN collision_year END AS collision_year, local_authority_ons_district, latitude, longitude FROM collisions WHERE (latitude IS NULL OR longitude IS NULL OR (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8))),
t AS (SELECT local_authority_ons_district, collision_year, count(*) AS n FROM c GROUP BY ALL),
g AS (SELECT local_authority_ons_district, collision_year, CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cell_row, CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cell_col, count(*) AS collisions
  FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT g.*, rank() OVER (PARTITION BY g.local_authority_ons_district, g.collision_year ORDER BY collisions DESC) AS rank, collisions / n AS share
FROM g JOIN t ON g.local_authority_ons_district IS NOT DISTINCT FROM t.local_authority_ons_district AND g.collision_year IS NOT DISTINCT FROM t.collision_year
