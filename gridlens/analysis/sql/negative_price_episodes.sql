WITH marked AS (
    SELECT *, NOT coalesce(lag(price) OVER timeline <= 0
                           AND instant - lag(instant) OVER timeline <= INTERVAL 1 HOUR, false) AS starts
    FROM (${newest_per_instant})
    WINDOW timeline AS (PARTITION BY area_id, series ORDER BY instant)
)
SELECT area_id, series, min(instant) AS first_utc, max(instant) AS last_utc, count(*)::INT AS points,
       min(price) AS min_price, avg(price) AS avg_price
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY area_id, series ORDER BY instant) AS episode
      FROM marked WHERE price <= 0)
GROUP BY area_id, series, episode
