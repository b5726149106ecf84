WITH o AS (SELECT *, row_number() OVER () AS _ord FROM collisions),
d AS (SELECT _ord, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(date, '%d/%m/%Y')::DATE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END AS day FROM o),
s AS (SELECT day, max(day) OVER (ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d),
f AS (SELECT day, COALESCE(day < seen, false) AS late, CASE WHEN day < seen THEN CAST(seen - day AS BIGINT) END AS days_late FROM s WHERE day IS NOT NULL)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS collisions, CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_collisions,
CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) / COUNT(*) AS late_share, AVG(days_late) AS mean_days_late
FROM f GROUP BY 1
