WITH versions AS (
    SELECT *, id AS row_id FROM (${fact_rows}) UNION ALL BY NAME SELECT * FROM (${last_edits})
), cells AS (${data_cells})
SELECT table_name, row_id, column_name, old.text AS old_text, new.text AS new_text,
       old.number AS old_number, new.number AS new_number,
       column_name IN ('second_of_day', 'utc_offset')
           OR (lower(coalesce(old.text, '')) = lower(coalesce(new.text, ''))
               AND coalesce(old.number, -1) = coalesce(new.number, -1)) AS hidden
FROM cells AS old JOIN cells AS new USING (table_name, row_id, column_name)
WHERE old.update_id IS NULL AND new.update_id IS NOT NULL
  AND (old.text IS DISTINCT FROM new.text OR old.number IS DISTINCT FROM new.number)
