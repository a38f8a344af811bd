WITH versions AS (
    -- A row that is gone still gets its cells, marked by a null update_id.
    SELECT logged.*, f.* EXCLUDE (table_name), f.id AS update_id, NULL AS issued_at
    FROM (SELECT DISTINCT table_name, row_id FROM audit_log) AS logged
    LEFT JOIN (${fact_rows}) AS f ON f.table_name = logged.table_name AND f.id = logged.row_id
), entries AS (
    SELECT audit_id, table_name, row_id, column_name, update_id IS NULL AS is_gone,
           [CASE WHEN column_name = 'day' THEN TRY_CAST(v AS DATE)::VARCHAR
                 WHEN column_name IN ('source', 'series', 'country', 'flow', 'utc_offset') THEN v
                 ELSE (TRY_CAST(v AS DOUBLE) + 0.0)::VARCHAR END
            FOR v IN [old_value, new_value, coalesce(text, number::VARCHAR)]] AS typed
    FROM audit_log JOIN (${data_cells}) USING (table_name, row_id, column_name)
), checked AS (
    SELECT *, [IF(row_number() OVER cell > 1 AND typed[1] IS DISTINCT FROM lag(typed[2]) OVER cell,
                  'broken_chain', NULL),
               CASE WHEN lead(audit_id) OVER cell IS NOT NULL THEN NULL WHEN is_gone THEN 'row_gone'
                    WHEN typed[2] IS DISTINCT FROM typed[3] THEN 'stale' END] AS findings
    FROM entries
    WINDOW cell AS (PARTITION BY table_name, row_id, column_name ORDER BY audit_id)
)
SELECT * FROM (SELECT audit_id, unnest(findings) AS finding, table_name, row_id, column_name FROM checked)
WHERE finding IS NOT NULL
