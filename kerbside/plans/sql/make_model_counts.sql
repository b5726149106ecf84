WITH o AS (SELECT *, row_number() OVER () AS _ord FROM vehicles), v AS (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY collision_index, vehicle_reference ORDER BY _ord) AS _rk FROM o) WHERE _rk = 1),
m AS (SELECT upper(trim(regexp_replace(generic_make_model, '\s+', ' ', 'g'))) AS t FROM v)
SELECT CASE WHEN t <> '' AND t <> '-1' THEN t END AS make_model, CAST(COUNT(*) AS BIGINT) AS vehicles FROM m GROUP BY 1
