WITH variants AS (
    SELECT table_name, map_from_entries(list(([column_name, label], usual_label))) AS usual
    FROM (${label_variants})
    WHERE label <> usual_label
    GROUP BY ALL
), respelled AS (
    SELECT *, id AS row_id, usual[['source', source]] AS new_source, usual[['series', series]] AS new_series,
           usual[['country', country]] AS new_country, usual[['flow', flow]] AS new_flow
    FROM (${fact_rows}) JOIN variants USING (table_name)
    WHERE coalesce(new_source, new_series, new_country, new_flow) IS NOT NULL
)
SELECT (SELECT coalesce(max(update_id), 0) FROM row_updates)
           + row_number() OVER (ORDER BY table_name, row_id) AS update_id,
       table_name, row_id, TIMESTAMP '2026-11-03 06:30:00' AS issued_at, day, second_of_day, utc_offset,
       coalesce(new_source, source) AS source, coalesce(new_series, series) AS series,
       coalesce(new_country, country) AS country, coalesce(new_flow, flow) AS flow,
       value_mwh, share, value, price_eur_mwh
FROM respelled ANTI JOIN row_updates USING (table_name, row_id)
