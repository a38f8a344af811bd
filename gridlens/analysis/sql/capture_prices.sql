WITH yearly AS (
    SELECT year(day)::INT AS year, source, coalesce(sum(value_mwh) FILTER (price IS NOT NULL), 0) AS priced_mwh,
           coalesce(sum(value_mwh) FILTER (price IS NULL), 0) AS unpriced_mwh,
           coalesce(sum(value_mwh * price), 0) AS value_eur
    FROM (${source_output}) LEFT JOIN (${daily_spot_prices}) USING (area_id, day)
    GROUP BY ALL
)
SELECT *, value_eur / nullif(priced_mwh, 0) AS capture_price,
       100 * capture_price / nullif(sum(value_eur) OVER same_year / nullif(sum(priced_mwh) OVER same_year, 0), 0)
           AS pct_of_market
FROM yearly
WINDOW same_year AS (PARTITION BY year)
