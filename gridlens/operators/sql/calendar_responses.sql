-- The validated responses that asked for exactly one calendar window of their table.
SELECT r.*, turn = max(turn) FILTER (verdict = 'ok') OVER (PARTITION BY dataset, area_id, window_start) AS is_last
FROM (${validated_responses}) AS r JOIN (${fact_tables}) ON table_name = dataset
WHERE window_start = date_trunc(grain, window_start) AND window_end + 1 = window_start + ('1 ' || grain)::INTERVAL
