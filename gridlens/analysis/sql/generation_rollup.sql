SELECT area_id, year, month, renewable, source, sum(value_mwh) AS mwh, count(DISTINCT day)::INT AS days
FROM (SELECT *, year(day)::INT AS year, month(day)::INT AS month FROM (${source_output}))
GROUP BY ROLLUP (area_id), ROLLUP (year, month), ROLLUP (renewable, source)
HAVING count(*) > 0
