WITH paired AS (
    SELECT g, e, e.row_id IS NOT NULL AS has_edit
    FROM generation AS g LEFT JOIN (${last_edits}) AS e ON e.table_name = 'generation' AND e.row_id = g.id
), versions AS (
    SELECT false AS is_after, has_edit, g.id, g.area_id, g.day, g.source, g.value_mwh FROM paired
    UNION ALL
    SELECT true, has_edit, g.id, g.area_id, IF(has_edit, e.day, g.day), IF(has_edit, e.source, g.source),
           IF(has_edit, e.value_mwh, g.value_mwh)
    FROM paired
)
SELECT area_id, year(day)::INT AS year, count(DISTINCT id) FILTER (has_edit) AS rows_touched,
       sum(IF(is_after, 0, value_mwh)) AS total_mwh_before, sum(IF(is_after, value_mwh, 0)) AS total_mwh_after,
       100 * sum(IF(renewable AND NOT is_after, value_mwh, 0)) / nullif(total_mwh_before, 0) AS pct_renewable_before,
       100 * sum(IF(renewable AND is_after, value_mwh, 0)) / nullif(total_mwh_after, 0) AS pct_renewable_after
FROM (WITH generation AS (FROM versions) FROM (${source_output}))
GROUP BY 1, 2
HAVING rows_touched > 0
