WITH loaded AS MATERIALIZED (
    SELECT table_name, area_id, day, second_of_day, country,
           label AS source, label AS series, label AS flow,
           measure AS value_mwh, measure AS value, measure AS price_eur_mwh,
           IF(payload_id IS NULL, loaded_at, TIMESTAMP '2026-11-03 06:30:00') AS loaded_at
    FROM (${daily_loaded_rows})
)
FROM (
    WITH generation AS (FROM loaded WHERE table_name = 'generation'),
         demand AS (FROM loaded WHERE table_name = 'demand'),
         prices AS (FROM loaded WHERE table_name = 'prices'),
         exchanges AS (FROM loaded WHERE table_name = 'exchanges')
    FROM (${results_refresh})
)
UNION ALL
SELECT 'coverage_refresh', table_order, unnest(['row_count', 'daily_change', 'first_day', 'last_day']),
       unnest([count(area_id), IF(count(area_id) = 0, NULL, count(*) FILTER (loaded_at::DATE = DATE '2026-11-03'))]),
       unnest([NULL, NULL, min(day)::VARCHAR, max(day)::VARCHAR])
FROM (${fact_tables}) LEFT JOIN loaded USING (table_name)
GROUP BY table_order
