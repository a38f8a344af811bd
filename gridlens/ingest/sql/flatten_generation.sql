SELECT payload_id, area_id, day, label AS source, measure AS value_mwh, share
FROM (${usable_points})
WHERE dataset = 'generation'
