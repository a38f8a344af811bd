SELECT payload_id, dataset, verdict, IF(verdict = 'ok', points, NULL) AS points,
       IF(verdict = 'ok', first_day, NULL) AS first_day, IF(verdict = 'ok', last_day, NULL) AS last_day
FROM (${validated_responses})
