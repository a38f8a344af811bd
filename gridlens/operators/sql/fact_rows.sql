-- The rows of all five fact tables under one another.
SELECT 'generation' AS table_name, source AS label, value_mwh AS measure, * FROM generation
UNION ALL BY NAME SELECT 'demand' AS table_name, series AS label, value_mwh AS measure, * FROM demand
UNION ALL BY NAME SELECT 'emissions' AS table_name, series AS label, value AS measure, * FROM emissions
UNION ALL BY NAME SELECT 'prices' AS table_name, series AS label, price_eur_mwh AS measure, * FROM prices
UNION ALL BY NAME SELECT 'exchanges' AS table_name, flow AS label, value_mwh AS measure, * FROM exchanges
