WITH due AS (
    SELECT * FROM (${calendar_responses}) WHERE window_start BETWEEN DATE '2014-01-01' AND DATE '2026-11-03'
), steps AS (
    SELECT dataset, area_id, payload_id, epoch(window_start) AS turn, window_start AS clear_from, window_end AS clear_to
    FROM due WHERE is_last
), windows AS (
    SELECT dataset, area_id, window_start, window_end, count(*) AS attempts,
           CASE WHEN bool_or(verdict = 'ok') THEN 'loaded' WHEN bool_or(verdict = 'empty') THEN 'empty'
                ELSE 'failed' END AS outcome,
           max(payload_id) FILTER (is_last) AS payload_id, coalesce(max(points) FILTER (is_last), 0) AS rows_loaded
    FROM due GROUP BY ALL
)
SELECT * EXCLUDE (window_end),
       (SELECT count(*) FROM (${fact_rows}) AS f
        WHERE table_name = w.dataset AND f.area_id = w.area_id
          AND day BETWEEN w.window_start AND w.window_end) AS rows_before,
       (SELECT count(*) FROM (${replaced_rows}) AS f
        WHERE table_name = w.dataset AND f.area_id = w.area_id
          AND day BETWEEN w.window_start AND w.window_end) AS rows_after
FROM windows AS w
