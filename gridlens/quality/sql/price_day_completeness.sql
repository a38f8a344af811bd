WITH marked AS (
    SELECT *, price_eur_mwh IS NOT NULL AND regexp_full_match(utc_offset, '[+-]\d\d:\d\d')
              AND second_of_day BETWEEN 0 AND 85500 AND second_of_day % 900 = 0 AS usable
    FROM prices WHERE series IS NOT NULL AND day IS NOT NULL
)
SELECT area_id, series, day, IF(bool_or(usable AND second_of_day % 3600 > 0), 900, 3600) AS step_seconds,
       (count(DISTINCT (second_of_day, utc_offset)) FILTER (usable))::INT AS points,
       CASE WHEN dayname(day) = 'Sunday' AND month(day) = 3 AND month(day + 7) = 4 THEN 23
            WHEN dayname(day) = 'Sunday' AND month(day) = 10 AND month(day + 7) = 11 THEN 25
            ELSE 24 END * 3600 // step_seconds AS expected_points,
       count(*) - points AS surplus_rows
FROM marked
GROUP BY area_id, series, day
HAVING points <> expected_points OR surplus_rows > 0
