WITH bands(band, first_time, last_time) AS (
    VALUES ('h00_07', 0, 28740), ('h08_09', 28800, 35940), ('h10_13', 36000, 50340),
           ('h14_17', 50400, 64740), ('h18_21', 64800, 79140), ('h22_23', 79200, 86340)
)
SELECT area_id, day, band, count(*) AS points, avg(price_eur_mwh) AS avg_price,
       min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price
FROM prices JOIN bands ON second_of_day BETWEEN first_time AND last_time
WHERE day IS NOT NULL AND price_eur_mwh IS NOT NULL
GROUP BY ALL
