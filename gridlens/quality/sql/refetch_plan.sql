WITH kept AS (
    SELECT table_name, area_id, day, max(loaded_at) AS loaded_at, count(*) AS row_count, count(measure) AS measured
    FROM (${fact_rows})
    GROUP BY ALL
), calendar AS (
    SELECT table_name, area_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM kept GROUP BY table_name, area_id
), short AS (
    SELECT DISTINCT 'prices' AS table_name, area_id, day, true AS is_short
    FROM (${price_day_completeness}) WHERE points < expected_points
), reasons AS (
    SELECT table_name, area_id, day,
           CASE WHEN row_count IS NULL THEN 'missing' WHEN loaded_at < day + 1 THEN 'provisional'
                WHEN measured < row_count OR is_short THEN 'incomplete' END AS reason
    FROM calendar LEFT JOIN kept USING (table_name, area_id, day) LEFT JOIN short USING (table_name, area_id, day)
    WHERE reason IS NOT NULL AND day < DATE '2026-11-03'
    UNION ALL
    SELECT table_name, area_id, start_day + unnest(range(skipped_days))::INT, 'skipped' FROM (${pending_ranges})
), flawed AS (
    SELECT * FROM reasons JOIN (${fact_tables}) USING (table_name)
), marked AS (
    SELECT *, day = date_trunc(grain, day)
              OR lag(day) OVER (PARTITION BY table_name, area_id ORDER BY day) IS DISTINCT FROM day - 1 AS starts
    FROM flawed
)
SELECT table_name AS dataset, area_id, min(day) AS window_start, max(day) AS window_end,
       min(day) || 'T00:00' AS start_text, max(day) || 'T23:59' AS end_text,
       (count(*) FILTER (reason = 'missing'))::INT AS missing_days,
       (count(*) FILTER (reason = 'skipped'))::INT AS skipped_days,
       (count(*) FILTER (reason = 'provisional'))::INT AS provisional_days,
       (count(*) FILTER (reason = 'incomplete'))::INT AS incomplete_days
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY table_name, area_id ORDER BY day) AS request FROM marked)
GROUP BY table_name, area_id, request
