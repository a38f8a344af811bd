WITH gaps AS (
    SELECT table_name, area_id, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY table_name, area_id ORDER BY day) - 1 AS gap_end
    FROM (SELECT DISTINCT table_name, area_id, day FROM (${fact_rows}) WHERE day IS NOT NULL)
    QUALIFY gap_start <= gap_end
)
SELECT *, (gap_end - gap_start + 1)::INT AS days,
       (SELECT count(DISTINCT payload_id) FROM payloads AS p
        WHERE dataset = table_name AND p.area_id = gaps.area_id AND status = 200
          AND window_start <= gap_end AND window_end >= gap_start) AS payloads_overlapping
FROM gaps
