-- The fact rows after the enclosing query's steps(dataset, area_id, payload_id, turn, clear_from, clear_to).
WITH candidates AS (
    SELECT *, -1 AS turn FROM (${fact_rows})
    UNION ALL BY NAME
    SELECT dataset AS table_name, area_id, turn, points.* FROM steps JOIN (${body_points}) AS points USING (payload_id)
)
SELECT * FROM candidates AS c
WHERE NOT EXISTS (
    SELECT 1 FROM steps AS later
    WHERE later.dataset = c.table_name AND later.area_id = c.area_id AND later.turn > c.turn
      AND c.day BETWEEN later.clear_from AND later.clear_to)
