SELECT (SELECT coalesce(max(id), 0) FROM exchanges) + row_number() OVER (ORDER BY turn, position) AS id,
       area_id, day, country, label AS flow, measure AS value_mwh, TIMESTAMP '2026-11-03 06:30:00' AS loaded_at
FROM (${usable_points})
WHERE dataset = 'exchanges'
