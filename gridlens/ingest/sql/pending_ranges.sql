WITH starts AS (
    SELECT table_name, area_id, max(day) AS last_day, coalesce(max(day) + 1, DATE '2014-01-01') AS start_day
    FROM (${known_areas}) LEFT JOIN (${fact_rows}) USING (table_name, area_id)
    GROUP BY ALL
)
SELECT own.*, (DATE '2026-11-04' - own.start_day)::INT AS days,
       own.start_day || 'T00:00' AS start_text, '2026-11-03T23:59' AS end_text,
       greatest(least(shared.start_day, DATE '2026-11-04') - own.start_day, 0)::INT AS skipped_days
FROM starts AS own JOIN starts AS shared ON shared.area_id = own.area_id AND shared.table_name = 'generation'
WHERE own.start_day <= DATE '2026-11-03'
