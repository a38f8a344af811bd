WITH documents AS (
    SELECT DISTINCT payload_id, dataset, fetched_at, TRY_CAST(body AS JSON) AS doc FROM payloads WHERE status = 200
)
SELECT dataset, regexp_replace(member.fullkey[3:], '\[\d+\]|"', '', 'g') AS path,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT payload_id) AS payloads,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM documents, json_tree(doc) AS member
WHERE starts_with(member.fullkey, '$.') AND NOT ends_with(member.fullkey, ']')
GROUP BY 1, 2, 3
