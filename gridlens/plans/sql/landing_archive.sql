WITH responses AS MATERIALIZED (${validated_responses}
), owners AS (
    SELECT dataset, area_id, day, arg_max(payload_id, turn) AS payload_id
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
          FROM responses WHERE verdict = 'ok')
    GROUP BY ALL
), owned AS (
    SELECT payload_id, count(*) AS days, sum(point_count)::BIGINT AS point_count
    FROM owners
    LEFT JOIN (SELECT payload_id, day, count(*) AS point_count FROM (${body_points}) GROUP BY ALL) USING (payload_id, day)
    GROUP BY ALL
)
SELECT payload_id, dataset, area_id,
       CASE WHEN days > 0 THEN 'live' WHEN verdict = 'ok' THEN 'superseded'
            WHEN verdict = 'empty' THEN 'empty' ELSE 'rejected' END AS state,
       coalesce(days, 0) AS owned_days, coalesce(point_count, 0) AS live_points
FROM responses LEFT JOIN owned USING (payload_id)
