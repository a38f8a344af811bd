WITH marks AS (
    SELECT table_name AS dataset, area_id, max(day) + 1 AS first_due FROM (${fact_rows}) GROUP BY ALL
), due AS (
    SELECT *, coalesce(first_due, DATE '2014-01-01') AS resume_day
    FROM (${validated_responses}) SEMI JOIN (${fact_tables}) ON table_name = dataset
    LEFT JOIN marks USING (dataset, area_id)
    WHERE window_start BETWEEN resume_day AND DATE '2026-11-03' AND window_end BETWEEN resume_day AND DATE '2026-11-03'
), steps AS (
    SELECT dataset, area_id, payload_id, turn, first_day AS clear_from, last_day AS clear_to
    FROM due WHERE verdict = 'ok'
), tried AS (
    SELECT dataset AS table_name, area_id, resume_day, count(*) FILTER (verdict = 'ok') AS applied,
           count(*) FILTER (verdict NOT IN ('ok', 'empty')) AS rejected
    FROM due GROUP BY ALL
)
SELECT tried.*, count(payload_id) AS new_rows, count(turn) AS row_count, max(day) AS last_day
FROM tried LEFT JOIN (${replaced_rows}) USING (table_name, area_id)
GROUP BY ALL
