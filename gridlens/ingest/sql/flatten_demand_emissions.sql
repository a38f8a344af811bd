SELECT dataset, payload_id, area_id, day, label AS series, measure AS value
FROM (${usable_points})
WHERE dataset IN ('demand', 'emissions')
