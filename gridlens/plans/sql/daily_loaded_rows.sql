WITH marks AS (SELECT area_id, max(day) AS mark, max(day) + 1 AS first_due FROM generation GROUP BY ALL)
SELECT * FROM (${rows_loaded_from_marks})
