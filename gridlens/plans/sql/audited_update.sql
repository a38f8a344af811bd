WITH originals AS (
    SELECT *, id AS row_id FROM (${fact_rows})
), versions AS (
    SELECT * FROM originals SEMI JOIN row_updates USING (table_name, row_id)
    UNION ALL BY NAME
    SELECT DISTINCT * FROM row_updates SEMI JOIN originals USING (table_name, row_id)
)
SELECT update_id, column_name, table_name, row_id, lag(text) OVER history AS old_text, text AS new_text,
       lag(number) OVER history AS old_number, number AS new_number
FROM (${data_cells})
WHERE column_name NOT IN ('second_of_day', 'utc_offset')
WINDOW history AS (PARTITION BY table_name, row_id, column_name ORDER BY issued_at NULLS FIRST, update_id)
QUALIFY update_id IS NOT NULL
    AND (lower(coalesce(old_text, '')) <> lower(coalesce(new_text, ''))
         OR coalesce(old_number, -1) <> coalesce(new_number, -1))
