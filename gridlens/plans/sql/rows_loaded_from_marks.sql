-- The fact rows after loading the days from each area's first_due in marks, each with the response that stopped its area.
WITH due AS (
    SELECT *, row_number() OVER (ORDER BY table_order, turn) AS place
    FROM (${validated_responses}) JOIN (${fact_tables}) ON table_name = dataset LEFT JOIN marks USING (area_id)
    WHERE window_start BETWEEN coalesce(first_due, DATE '2014-01-01') AND DATE '2026-11-03'
      AND window_end BETWEEN coalesce(first_due, DATE '2014-01-01') AND DATE '2026-11-03'
), stops AS (
    SELECT area_id, min(place) AS stop, arg_min(payload_id, place) AS stopped_at
    FROM due WHERE verdict NOT IN ('ok', 'empty') AND (mark IS NULL OR window_start > mark) GROUP BY ALL
), steps AS (
    SELECT dataset, area_id, payload_id, turn, first_day AS clear_from, last_day AS clear_to
    FROM due LEFT JOIN stops USING (area_id)
    WHERE verdict = 'ok' AND (stop IS NULL OR place < stop)
)
SELECT * FROM (${replaced_rows}) LEFT JOIN stops USING (area_id)
