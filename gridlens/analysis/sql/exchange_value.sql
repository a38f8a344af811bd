WITH valued AS (
    SELECT e.*, e.day - p.day AS age, IF(age <= 7, value_mwh * price, NULL) AS eur
    FROM (SELECT * FROM exchanges WHERE day IS NOT NULL) AS e
    ASOF LEFT JOIN (${daily_spot_prices}) AS p ON p.area_id = e.area_id AND e.day >= p.day
    WHERE country IS NOT NULL AND value_mwh IS NOT NULL AND lower(flow) IN ('exportación', 'importación')
)
SELECT year(day)::INT AS year, country, coalesce(sum(-eur) FILTER (lower(flow) = 'exportación'), 0) AS export_eur,
       coalesce(sum(eur) FILTER (lower(flow) = 'importación'), 0) AS import_eur, export_eur - import_eur AS net_eur,
       count(eur) FILTER (age > 0) AS carried_rows, count(*) - count(eur) AS unpriced_rows
FROM valued
GROUP BY 1, 2
