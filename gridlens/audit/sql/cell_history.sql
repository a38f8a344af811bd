SELECT table_name, row_id, column_name, (row_number() OVER cell)::INT AS version, audit_id, new_value AS value_text,
       logged_at AS valid_from, lead(logged_at) OVER cell AS valid_to, lead(audit_id) OVER cell IS NULL AS is_current
FROM audit_log
WINDOW cell AS (PARTITION BY table_name, row_id, column_name ORDER BY audit_id)
UNION ALL
SELECT table_name, row_id, column_name, 0, NULL, first(old_value ORDER BY audit_id), NULL,
       first(logged_at ORDER BY audit_id), false
FROM audit_log
GROUP BY table_name, row_id, column_name
