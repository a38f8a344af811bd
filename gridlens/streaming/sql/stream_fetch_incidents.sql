WITH failed AS (
    SELECT DISTINCT payload_id, area_id, dataset, status, fetched_at
    FROM payloads
    WHERE status IS DISTINCT FROM 200 OR regexp_full_match(coalesce(body, ''), '[ \t\r\n]*')
), marked AS (
    SELECT *,
           fetched_at - lag(fetched_at) OVER (PARTITION BY area_id ORDER BY fetched_at) > INTERVAL 30 MINUTES AS starts
    FROM failed
)
SELECT area_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failures,
       count(DISTINCT dataset)::INT AS datasets, count(*) FILTER (status IS NULL) AS unanswered
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY area_id ORDER BY fetched_at) AS incident FROM marked)
GROUP BY area_id, incident
