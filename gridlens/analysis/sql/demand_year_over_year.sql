WITH daily AS (
    SELECT area_id, year(day)::INT AS year, month(day)::INT AS month, dayofmonth(day) AS nth, sum(value_mwh) AS used
    FROM demand
    WHERE lower(series) = 'demanda' AND day IS NOT NULL AND value_mwh IS NOT NULL
    GROUP BY ALL
)
SELECT d.area_id, d.year, d.month, count(*)::INT AS days, sum(d.used) AS mwh,
       sum(sum(d.used)) OVER (PARTITION BY d.area_id, d.year ORDER BY d.month) AS ytd_mwh,
       count(e.used)::INT AS matched_days,
       100 * sum(d.used) FILTER (e.used IS NOT NULL) / nullif(sum(e.used), 0) AS pct_of_previous_year
FROM daily AS d
LEFT JOIN daily AS e ON e.area_id = d.area_id AND e.year = d.year - 1 AND e.month = d.month AND e.nth = d.nth
GROUP BY d.area_id, d.year, d.month
