WITH produced AS (${source_output}), emitted AS (
    SELECT * FROM emissions WHERE day IS NOT NULL AND value IS NOT NULL AND lower(series) <> 'generación total'
), output AS (
    SELECT area_id, year(day)::INT AS year, count(DISTINCT day)::INT AS days, sum(value_mwh) AS generation_mwh
    FROM produced SEMI JOIN emitted USING (area_id, day)
    GROUP BY ALL
), emitters AS (
    SELECT area_id, year(day)::INT AS year, series, sum(value::DECIMAL(24, 6)) AS amount
    FROM emitted SEMI JOIN produced USING (area_id, day)
    GROUP BY ALL
)
SELECT area_id, year, days, generation_mwh, sum(amount)::DOUBLE AS emissions,
       sum(amount)::DOUBLE / nullif(generation_mwh, 0) AS intensity,
       first(series ORDER BY amount DESC, series) AS top_emitter, max(amount)::DOUBLE AS top_emitter_emissions
FROM output JOIN emitters USING (area_id, year)
GROUP BY area_id, year, days, generation_mwh
