WITH published AS (
    SELECT 'annual_breakdown' AS report, id, to_json(r) AS cells FROM (${annual_breakdown}) AS r
    UNION ALL SELECT 'monthly_price_matrix', id, to_json(r) FROM (${monthly_price_matrix}) AS r
    UNION ALL SELECT 'band_price_matrix', id, to_json(r) FROM (${band_price_matrix}) AS r
    UNION ALL SELECT 'exchange_balance', id, to_json(r) FROM (${exchange_balance}) AS r
    UNION ALL SELECT 'generation_headlines', 1, to_json(r) FROM (${generation_headlines}) AS r
    UNION ALL SELECT 'price_headlines', 1, to_json(r) FROM (${price_headlines}) AS r
    UNION ALL SELECT 'peak_valley_headlines', 1, to_json(r) FROM (${peak_valley_headlines}) AS r
    UNION ALL SELECT 'exchange_headlines', 1, to_json(r) FROM (${exchange_headlines}) AS r
)
SELECT report, id AS row_id, key AS column_name, IF(type = 'VARCHAR', NULL, TRY_CAST(value AS DOUBLE)) AS number_value,
       IF(type = 'VARCHAR', value ->> '$', NULL) AS text_value
FROM (SELECT report, published.id, key, type, value FROM published, json_each(cells))
WHERE key <> 'id'
