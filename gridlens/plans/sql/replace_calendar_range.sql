WITH steps AS (
    SELECT dataset, area_id, payload_id, year(window_start) AS turn, window_start AS clear_from, window_end AS clear_to
    FROM (${calendar_responses})
    WHERE is_last AND year(window_start) BETWEEN 2014 AND 2026
)
SELECT id AS kept_id, payload_id, area_id, day, label AS source, measure AS value_mwh, share
FROM (${replaced_rows})
WHERE table_name = 'generation'
