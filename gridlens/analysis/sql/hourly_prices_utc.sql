SELECT area_id, series, date_trunc('hour', instant) AS hour_utc, count(*)::INT AS points,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (${newest_per_instant})
GROUP BY ALL
