WITH hourly AS (
    SELECT area_id, series, day, second_of_day // 3600 AS hour, avg(price_eur_mwh) AS price
    FROM prices
    WHERE day IS NOT NULL AND series IS NOT NULL AND price_eur_mwh IS NOT NULL AND second_of_day BETWEEN 0 AND 86399
    GROUP BY ALL
), windows AS (
    SELECT area_id, series, day, hour, avg(price) OVER four_hours AS level
    FROM hourly
    WINDOW four_hours AS (PARTITION BY area_id, series, day ORDER BY hour RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER four_hours = 4
)
SELECT area_id, series, day,
       first(hour ORDER BY round(level, 6) DESC, hour) AS peak_hour,
       first(level ORDER BY round(level, 6) DESC, hour) AS peak_price,
       first(hour ORDER BY round(level, 6), hour) AS valley_hour,
       first(level ORDER BY round(level, 6), hour) AS valley_price
FROM windows
GROUP BY ALL
