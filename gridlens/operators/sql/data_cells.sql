-- One row per data cell of the enclosing query's versions(table_name, row_id, update_id, issued_at, ...).
SELECT * FROM (
    SELECT table_name, row_id, update_id, issued_at,
           unnest(['day', 'second_of_day', 'utc_offset', 'source', 'series', 'country', 'flow',
                   'value_mwh', 'share', 'value', 'price_eur_mwh']) AS column_name,
           unnest([day::VARCHAR, NULL, utc_offset, source, series, country, flow]) AS text,
           unnest([NULL, second_of_day, NULL, NULL, NULL, NULL, NULL, value_mwh, share, value, price_eur_mwh]) AS number
    FROM versions)
WHERE list_contains(CASE table_name
    WHEN 'generation' THEN ['day', 'source', 'value_mwh', 'share']
    WHEN 'demand' THEN ['day', 'series', 'value_mwh']
    WHEN 'emissions' THEN ['day', 'series', 'value']
    WHEN 'prices' THEN ['day', 'second_of_day', 'utc_offset', 'series', 'price_eur_mwh']
    WHEN 'exchanges' THEN ['day', 'country', 'flow', 'value_mwh'] END, column_name)
