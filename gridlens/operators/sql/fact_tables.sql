-- The fact tables in load order, with the calendar window in which each is requested.
SELECT *
FROM (VALUES (1, 'generation', 'year'), (2, 'demand', 'year'), (3, 'emissions', 'year'),
             (4, 'prices', 'month'), (5, 'exchanges', 'year')) AS tables(table_order, table_name, grain)
