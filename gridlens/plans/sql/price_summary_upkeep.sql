WITH edited AS (
    SELECT area_id, e.row_id IS NOT NULL AS has_edit, strftime(p.day, '%Y%m')::INT AS old_month,
           strftime(IF(has_edit, e.day, p.day), '%Y%m')::INT AS month,
           IF(has_edit, e.price_eur_mwh, p.price_eur_mwh) AS price
    FROM prices AS p LEFT JOIN (${last_edits}) AS e ON e.table_name = 'prices' AND e.row_id = p.id
), summary AS (
    SELECT area_id, month, count(*) AS points, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
    FROM edited WHERE month IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM edited AS e
                  WHERE has_edit AND e.area_id = s.area_id AND s.month IN (e.old_month, e.month)) AS touched
FROM summary AS s
