SELECT table_name, area_id, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
       count(payload_id) AS new_rows, sum(measure) AS value_sum, stopped_at
FROM (${daily_loaded_rows})
GROUP BY ALL
