SELECT area_id, day, avg(price_eur_mwh) AS price
FROM prices
WHERE lower(series) = 'spot' AND day IS NOT NULL AND price_eur_mwh IS NOT NULL
GROUP BY ALL
