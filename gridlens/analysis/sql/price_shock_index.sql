WITH monthly AS (
    SELECT area_id, year(day)::INT AS year, month(day)::INT AS month, count(*)::INT AS days, avg(price) AS avg_price
    FROM (${daily_spot_prices})
    GROUP BY ALL
)
SELECT m.*, 100 * m.avg_price / nullif(base.avg_price, 0) AS pct_of_base,
       100 * m.avg_price / nullif(peak.avg_price, 0) AS pct_of_peak,
       100 * m.avg_price / nullif(max(m.avg_price) OVER (PARTITION BY m.area_id ORDER BY m.year, m.month), 0)
           AS pct_of_record
FROM monthly AS m
LEFT JOIN monthly AS base ON base.area_id = m.area_id AND base.month = m.month AND base.year = 2014
LEFT JOIN monthly AS peak ON peak.area_id = m.area_id AND peak.month = m.month AND peak.year = 2022
