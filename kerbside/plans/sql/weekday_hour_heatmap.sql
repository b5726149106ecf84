WITH d AS (SELECT CAST(dayofweek(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(date, '%d/%m/%Y')::DATE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END) + 1 AS BIGINT) AS weekday, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(time, 1, 2) AS BIGINT) END AS hour, collision_severity FROM collisions)
SELECT weekday, hour, CAST(COUNT(*) AS BIGINT) AS collisions, CAST(COUNT(*) FILTER (WHERE collision_severity IN (1, 2)) AS BIGINT) AS ksi FROM d WHERE weekday IS NOT NULL AND hour IS NOT NULL GROUP BY weekday, hour
