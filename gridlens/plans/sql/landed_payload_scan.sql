SELECT payload_id, dataset, area_id, window_start, window_end, status, fetched_at,
       count(*) AS deliveries, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM payloads
GROUP BY ALL
