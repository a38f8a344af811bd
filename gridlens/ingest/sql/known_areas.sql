-- Every area in any table, paired with each fact table.
SELECT area_id, unnest(['generation', 'demand', 'emissions', 'prices', 'exchanges']) AS table_name
FROM (SELECT area_id FROM (${fact_rows}) UNION SELECT area_id FROM payloads)
