WITH sources AS (
    SELECT area_id, year(day) AS year, source, sum((value_mwh * 1e6)::HUGEINT) AS wh,
           lower(source) IN ('eólica', 'hidráulica', 'solar térmica', 'solar fotovoltaica',
                             'otras renovables', 'residuos renovables') AS renewable
    FROM generation
    WHERE day IS NOT NULL AND lower(source) <> 'generación total'
    GROUP BY ALL
), produced AS (
    SELECT area_id, year, sum(wh) AS g, coalesce(sum(wh) FILTER (renewable), 0) AS r,
           first(source ORDER BY wh DESC NULLS LAST, source) AS top_source, max(wh) AS top_wh,
           first(source ORDER BY wh DESC NULLS LAST, source) FILTER (renewable) AS top_renewable,
           max(wh) FILTER (renewable) AS top_renewable_wh
    FROM sources
    GROUP BY ALL
), consumed AS (
    SELECT area_id, year(day) AS year, sum((value_mwh * 1e6)::HUGEINT) AS c FROM demand GROUP BY ALL
), partners AS (
    SELECT area_id, year, first(country ORDER BY sent, country) AS top_exporter,
           first(country ORDER BY received DESC, country) AS top_importer
    FROM (SELECT area_id, year(day) AS year, country,
                 coalesce(sum(value_mwh::DECIMAL(24, 6)) FILTER (lower(flow) = 'exportación'), 0) AS sent,
                 coalesce(sum(value_mwh::DECIMAL(24, 6)) FILTER (lower(flow) = 'importación'), 0) AS received
          FROM exchanges WHERE country IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY year)::INT AS id, year::INT AS year,
       round(r, -4) / 1e6 AS renewable_generation,
       round(g, -4) / 1e6 AS total_generation,
       sign(r * g) * ((20000 * abs(r) + abs(g)) // nullif(2 * abs(g), 0)) / 100 AS pct_renewable,
       round(c, -4) / 1e6 AS total_consumption,
       sign(r * c) * ((20000 * abs(r) + abs(c)) // nullif(2 * abs(c), 0)) / 100 AS pct_renewable_consumption,
       sign(c * g) * ((20000 * abs(c) + abs(g)) // nullif(2 * abs(g), 0)) / 100 AS pct_consumption,
       top_source, round(top_wh, -4) / 1e6 AS top_source_mwh,
       top_renewable, round(top_renewable_wh, -4) / 1e6 AS top_renewable_mwh,
       top_exporter, top_importer
FROM produced LEFT JOIN consumed USING (area_id, year) LEFT JOIN partners USING (area_id, year)
