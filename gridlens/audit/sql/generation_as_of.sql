WITH first_edits AS (
    SELECT row_id, column_name, first(old_value ORDER BY audit_id) AS old_value
    FROM audit_log
    WHERE table_name = 'generation' AND logged_at > TIMESTAMP '2025-01-01'
      AND column_name IN ('day', 'source', 'value_mwh', 'share')
    GROUP BY ALL
), undone AS (
    SELECT row_id AS id, map_from_entries(list((column_name, old_value))) AS old FROM first_edits GROUP BY ALL
)
SELECT id, area_id,
       IF(map_contains(old, 'day'), TRY_CAST(old['day'] AS DATE), day) AS day,
       IF(map_contains(old, 'source'), old['source'], source) AS source,
       IF(map_contains(old, 'value_mwh'), TRY_CAST(old['value_mwh'] AS DOUBLE), value_mwh) AS value_mwh,
       IF(map_contains(old, 'share'), TRY_CAST(old['share'] AS DOUBLE), share) AS share,
       coalesce(cardinality(old), 0)::INT AS restored_cells
FROM generation LEFT JOIN undone USING (id)
WHERE loaded_at <= TIMESTAMP '2025-01-01'
