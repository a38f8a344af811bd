SELECT payload_id, area_id, day, country, label AS flow, measure AS value_mwh
FROM (${usable_points})
WHERE dataset = 'exchanges'
