WITH steps AS (
    SELECT dataset, area_id, payload_id, turn, first_day AS clear_from, last_day AS clear_to
    FROM (${validated_responses})
    WHERE verdict = 'ok'
)
SELECT table_name, area_id, strftime(day, '%Y%m')::INT AS month, count(*) AS row_count,
       count(payload_id) AS new_rows, sum(measure) AS value_sum
FROM (${replaced_rows})
GROUP BY ALL
