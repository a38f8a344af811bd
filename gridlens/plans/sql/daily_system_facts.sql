WITH produced AS (
    SELECT area_id, day, sum(value_mwh) AS generation_mwh, sum(IF(renewable, value_mwh, 0)) AS renewable_mwh
    FROM (${source_output})
    GROUP BY ALL
), other AS (
    SELECT area_id, day,
           sum(measure) FILTER (table_name = 'demand' AND lower(label) = 'demanda') AS demand_mwh,
           sum(value) AS emissions, sum(measure) FILTER (lower(flow) = 'saldo') AS net_import_mwh,
           avg(price_eur_mwh) AS avg_price, min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price
    FROM (${fact_rows})
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, day, generation_mwh, renewable_mwh, other.* EXCLUDE (area_id, day),
       100 * demand_mwh / nullif(generation_mwh + coalesce(net_import_mwh, 0), 0) AS pct_demand_of_supply
FROM other LEFT JOIN produced USING (area_id, day)
