WITH g AS (SELECT police_force, COUNT(*) AS collisions, COUNT(*) FILTER (WHERE collision_severity = 1) AS fatal FROM collisions GROUP BY police_force)
SELECT police_force, CAST(collisions AS BIGINT) AS collisions, CAST(fatal AS BIGINT) AS fatal, CAST(fatal AS DOUBLE) / collisions AS fatal_rate,
CAST(collisions AS DOUBLE) / SUM(collisions) OVER () AS share, CAST(RANK() OVER (ORDER BY collisions DESC) AS BIGINT) AS rank FROM g
