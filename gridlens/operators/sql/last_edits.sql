SELECT DISTINCT ON (table_name, row_id) * FROM row_updates ORDER BY table_name, row_id, issued_at DESC, update_id DESC
