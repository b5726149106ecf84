WITH c AS (SELECT collision_index, 'collision_ref_no' AS column_name, collision_ref_no AS value FROM collisions WHERE collision_ref_no IS NOT NULL UNION ALL SELECT collision_index, 'time' AS column_name, time AS value FROM collisions WHERE time IS NOT NULL UNION ALL SELECT collision_index, 'lsoa_of_accident_location' AS column_name, lsoa_of_accident_location AS value FROM collisions WHERE lsoa_of_accident_location IS NOT NULL), t AS (SELECT *, trim(value, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS tv FROM c),
p AS (SELECT *, CASE WHEN regexp_full_match(tv, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tv AS DOUBLE) END AS x FROM t)
SELECT collision_index, column_name, value, CASE WHEN isfinite(x) THEN x END AS number FROM p
