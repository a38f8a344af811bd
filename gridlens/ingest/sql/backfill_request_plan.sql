WITH starts AS (
    SELECT table_name AS dataset, area_id, IF(table_name = 'prices', INTERVAL 1 MONTH, INTERVAL 1 YEAR) AS step,
           unnest(generate_series(DATE '2014-01-01', DATE '2026-11-03', step))::DATE AS window_start
    FROM (${known_areas})
), windows AS (
    SELECT * EXCLUDE (step), (window_start + step)::DATE - 1 AS window_end FROM starts
)
SELECT *, window_start || 'T00:00' AS start_text, window_end || 'T23:59' AS end_text,
       (least(window_end, DATE '2026-11-03') - window_start + 1)::INT AS due_days,
       (SELECT count(DISTINCT day) FROM (${fact_rows}) AS f
        WHERE f.table_name = w.dataset AND f.area_id = w.area_id
          AND day BETWEEN w.window_start AND least(w.window_end, DATE '2026-11-03'))::INT AS stored_days,
       (SELECT count(DISTINCT payload_id) FROM payloads AS p
        WHERE p.dataset = w.dataset AND p.area_id = w.area_id
          AND p.window_start = w.window_start AND p.window_end = w.window_end) AS attempts
FROM windows AS w
