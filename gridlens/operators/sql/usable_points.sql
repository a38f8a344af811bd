SELECT * EXCLUDE (points, first_day, last_day, verdict)
FROM (${validated_responses}) JOIN (${body_points}) USING (payload_id)
WHERE verdict = 'ok'
