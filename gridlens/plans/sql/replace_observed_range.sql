WITH steps AS (
    SELECT dataset, area_id, payload_id, turn, first_day AS clear_from, last_day AS clear_to
    FROM (${validated_responses})
    WHERE verdict = 'ok'
)
SELECT id AS kept_id, payload_id, area_id, day, second_of_day, utc_offset, label AS series, measure AS price_eur_mwh
FROM (${replaced_rows})
WHERE table_name = 'prices'
