WITH priced AS (
    SELECT area_id, series, day, year(day)::INT AS year, price_eur_mwh AS price
    FROM prices WHERE day IS NOT NULL AND series IS NOT NULL AND price_eur_mwh IS NOT NULL
), daily AS (
    SELECT area_id, series, year, day, avg(price) AS level, max(price) - min(price) AS swing FROM priced GROUP BY ALL
), yearly AS (
    SELECT area_id, series, year, stddev_samp(price) AS stddev_price FROM priced GROUP BY ALL
)
SELECT d.area_id, d.series, d.year, count(*)::INT AS days, stddev_price, avg(d.swing) AS avg_daily_range,
       count(e.level)::INT AS moves, avg(abs(d.level - e.level)) AS avg_move, max(abs(d.level - e.level)) AS max_move
FROM daily AS d JOIN yearly USING (area_id, series, year)
LEFT JOIN daily AS e ON e.area_id = d.area_id AND e.series = d.series AND e.day = d.day - 1
GROUP BY ALL
