WITH marks AS (SELECT area_id, max(day) AS mark, max(day) - 6 AS first_due FROM generation GROUP BY ALL),
     given AS (SELECT table_name, area_id, count(*) AS given_rows FROM (${fact_rows}) GROUP BY ALL)
SELECT table_name, area_id, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
       count(payload_id) AS new_rows, coalesce(max(given_rows), 0) - count(id) AS removed_rows,
       sum(measure) AS value_sum, stopped_at
FROM (${rows_loaded_from_marks}) LEFT JOIN given USING (table_name, area_id)
GROUP BY ALL
