WITH entries AS (
    SELECT *, strftime(logged_at, '%Y%m')::INT AS month,
           count(*) OVER (PARTITION BY table_name, column_name, month, row_id) AS of_row,
           IF(column_name IN ('value_mwh', 'value', 'share', 'price_eur_mwh'),
              abs(TRY_CAST(new_value AS DOUBLE) - TRY_CAST(old_value AS DOUBLE)), NULL) AS change
    FROM audit_log
)
SELECT table_name, column_name, month, count(*) AS changes, count(DISTINCT row_id) AS rows_changed,
       max(of_row) AS max_changes_per_row,
       count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS filled,
       count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS cleared,
       avg(change) FILTER (isfinite(change)) AS mean_abs_change, max(change) FILTER (isfinite(change)) AS max_abs_change
FROM entries
GROUP BY ALL
