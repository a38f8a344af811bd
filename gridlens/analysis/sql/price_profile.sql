SELECT year(day)::INT AS year, quarter(day)::INT AS quarter, isodow(day) > 5 AS weekend, second_of_day // 3600 AS hour,
       count(*) AS points, avg(price_eur_mwh) AS avg_price, quantile_cont(price_eur_mwh, 0.1) AS p10,
       quantile_cont(price_eur_mwh, 0.5) AS p50, quantile_cont(price_eur_mwh, 0.9) AS p90,
       100 * avg((price_eur_mwh <= 0)::INT) AS pct_not_positive
FROM prices
WHERE day IS NOT NULL AND price_eur_mwh IS NOT NULL AND second_of_day BETWEEN 0 AND 86399
GROUP BY ALL
