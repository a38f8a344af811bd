SELECT table_name, row_id,
       (SELECT count(DISTINCT update_id) FROM row_updates AS u
        WHERE u.table_name = e.table_name AND u.row_id = e.row_id) AS updates,
       update_id AS last_update_id, day,
       CASE table_name WHEN 'generation' THEN source WHEN 'exchanges' THEN flow ELSE series END AS label,
       CASE table_name WHEN 'emissions' THEN value WHEN 'prices' THEN price_eur_mwh ELSE value_mwh END AS measure
FROM (${last_edits}) AS e SEMI JOIN (SELECT table_name, id AS row_id FROM (${fact_rows})) USING (table_name, row_id)
