WITH yearly AS (
    SELECT year(day)::INT AS year, country,
           coalesce(sum(value_mwh::DECIMAL(24, 6)) FILTER (lower(flow) = 'exportación'), 0) AS sent,
           coalesce(sum(value_mwh::DECIMAL(24, 6)) FILTER (lower(flow) = 'importación'), 0) AS received,
           coalesce(sum(value_mwh::DECIMAL(24, 6)) FILTER (lower(flow) = 'saldo'), 0) AS net
    FROM exchanges WHERE day IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT year, country, sent::DOUBLE AS export_mwh, received::DOUBLE AS import_mwh, net::DOUBLE AS balance_mwh,
       row_number() OVER (PARTITION BY year ORDER BY sent, country)::INT AS export_rank,
       row_number() OVER (PARTITION BY year ORDER BY received DESC, country)::INT AS import_rank,
       sum(net) OVER (PARTITION BY country ORDER BY year)::DOUBLE AS cumulative_balance_mwh
FROM yearly
