SELECT area_id, series, instant AS latest_utc, id AS latest_id, price AS latest_price,
       lag(instant) OVER timeline AS previous_utc, lag(price) OVER timeline AS previous_price
FROM (${newest_per_instant})
WINDOW timeline AS (PARTITION BY area_id, series ORDER BY instant)
QUALIFY lead(instant) OVER timeline IS NULL
