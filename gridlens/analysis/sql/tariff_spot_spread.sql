WITH hourly AS (
    SELECT area_id, day, second_of_day // 3600 AS hour, utc_offset, lower(series) AS kind, avg(price_eur_mwh) AS price
    FROM prices WHERE price_eur_mwh IS NOT NULL AND second_of_day BETWEEN 0 AND 86399 GROUP BY ALL
)
SELECT area_id, year(day)::INT AS year,
       CASE WHEN hour < 8 THEN 'h00_07' WHEN hour < 10 THEN 'h08_09' WHEN hour < 14 THEN 'h10_13'
            WHEN hour < 18 THEN 'h14_17' WHEN hour < 22 THEN 'h18_21' ELSE 'h22_23' END AS band,
       count(*) AS hours, avg(t.price) AS avg_tariff, avg(s.price) AS avg_spot, avg(t.price - s.price) AS avg_spread,
       min(t.price - s.price) AS min_spread, max(t.price - s.price) AS max_spread
FROM hourly AS t JOIN hourly AS s USING (area_id, day, hour, utc_offset)
WHERE t.kind = 'pvpc' AND s.kind = 'spot'
GROUP BY ALL
