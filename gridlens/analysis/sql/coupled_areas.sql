WITH RECURSIVE curves AS (
    SELECT area_id, day, year(day)::INT AS year,
           list_sort(list(DISTINCT (second_of_day, utc_offset, price_eur_mwh))) AS curve
    FROM prices
    WHERE lower(series) = 'spot' AND day IS NOT NULL AND second_of_day IS NOT NULL AND utc_offset IS NOT NULL
      AND price_eur_mwh IS NOT NULL
    GROUP BY ALL
    HAVING len(curve) >= 23 AND count(DISTINCT price_eur_mwh) > 1
), links AS (
    SELECT a.year, a.day, a.area_id, b.area_id AS other FROM curves AS a JOIN curves AS b USING (day, curve)
), reachable AS (
    SELECT year, area_id, other FROM links
    UNION
    SELECT r.year, r.area_id, l.other FROM reachable AS r JOIN links AS l ON l.year = r.year AND l.area_id = r.other
)
SELECT year, area_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       (SELECT count(DISTINCT day) FROM links AS l
        WHERE l.year = r.year AND l.area_id = r.area_id AND l.other <> l.area_id)::INT AS shared_days
FROM reachable AS r
GROUP BY year, area_id
