SELECT table_name, loaded_at::DATE AS load_date, count(*) AS rows_loaded, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (day < loaded_at::DATE - 7) AS backfilled_rows
FROM (${fact_rows})
GROUP BY ALL
