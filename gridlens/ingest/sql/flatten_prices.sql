SELECT payload_id, area_id, day, second_of_day, utc_offset, label AS series, measure AS price_eur_mwh
FROM (${usable_points})
WHERE dataset = 'prices'
