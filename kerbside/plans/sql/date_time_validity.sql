WITH d AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(date, '%d/%m/%Y')::DATE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END AS pd FROM collisions)
SELECT 'date_null' AS "check", CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS rows FROM d
UNION ALL SELECT 'date_other_format', CAST(COUNT(*) FILTER (WHERE pd IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS BIGINT) FROM d
UNION ALL SELECT 'date_invalid', CAST(COUNT(*) FILTER (WHERE date IS NOT NULL AND pd IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'time_null', CAST(COUNT(*) FILTER (WHERE time IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'time_invalid', CAST(COUNT(*) FILTER (WHERE time IS NOT NULL AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]')) AS BIGINT) FROM d
UNION ALL SELECT 'weekday_mismatch', CAST(COUNT(*) FILTER (WHERE pd IS NOT NULL AND day_of_week IS NOT NULL AND day_of_week <> -1 AND day_of_week <> dayofweek(pd) + 1) AS BIGINT) FROM d
UNION ALL SELECT 'year_mismatch', CAST(COUNT(*) FILTER (WHERE pd IS NOT NULL AND collision_year IS NOT NULL AND year(pd) <> collision_year) AS BIGINT) FROM d
