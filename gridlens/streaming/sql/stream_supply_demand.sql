WITH produced AS (
    SELECT area_id, day, sum(value_mwh) AS generation_mwh FROM (${source_output}) GROUP BY ALL
), consumed AS (
    SELECT area_id, day, sum(value_mwh) AS demand_mwh
    FROM demand WHERE lower(series) = 'demanda' AND day IS NOT NULL AND value_mwh IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * demand_mwh / nullif(generation_mwh, 0) AS pct_consumption,
       CASE WHEN generation_mwh IS NULL THEN 'no_generation' WHEN demand_mwh IS NULL THEN 'no_demand'
            ELSE 'paired' END AS state
FROM produced FULL JOIN consumed USING (area_id, day)
