SELECT table_name, strftime(day, '%Y%m')::INT AS month, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, sum(measure) AS value_sum
FROM (SELECT table_name, day, id, measure FROM (${fact_rows})
      UNION ALL SELECT 'audit_log', logged_at::DATE, audit_id, NULL FROM audit_log)
GROUP BY ALL
