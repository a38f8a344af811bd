WITH days AS (
    SELECT area_id, day, sum(value_mwh) AS total, sum(IF(renewable, value_mwh, 0)) AS renewed
    FROM (${source_output})
    GROUP BY ALL
), trailing_days AS (
    SELECT area_id, d.day, d.day - e.day AS age, e.total, e.renewed
    FROM days AS d JOIN days AS e USING (area_id)
    WHERE age BETWEEN 0 AND 364
)
SELECT area_id, day,
       100 * sum(renewed) FILTER (age = 0) / nullif(sum(total) FILTER (age = 0), 0) AS pct_day,
       100 * sum(renewed) FILTER (age < 30) / nullif(sum(total) FILTER (age < 30), 0) AS pct_30_days,
       100 * sum(renewed) / nullif(sum(total), 0) AS pct_365_days, count(*)::INT AS days_in_365
FROM trailing_days
GROUP BY ALL
