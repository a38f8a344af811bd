WITH yearly AS (
    SELECT year(day)::INT AS year, source, renewable, sum(value_mwh::DECIMAL(24, 6)) AS output
    FROM (${source_output})
    GROUP BY ALL
)
SELECT year, source, renewable, output::DOUBLE AS mwh,
       100 * output / nullif(sum(output) OVER (PARTITION BY year), 0) AS pct_of_year,
       (SELECT output::DOUBLE FROM yearly AS e WHERE e.source = y.source AND e.year = y.year - 1) AS previous_mwh,
       row_number() OVER (PARTITION BY year ORDER BY output DESC, source)::INT AS source_rank,
       IF(renewable, row_number() OVER (PARTITION BY year, renewable ORDER BY output DESC, source), 0)::INT
           AS renewable_rank
FROM yearly AS y
