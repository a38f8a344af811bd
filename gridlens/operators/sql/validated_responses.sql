-- One row per response with its verdict, and its turn in the order of fetching.
WITH shaped AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc,
           json_extract(doc, '$.included[*]') AS outer_entries,
           IF(dataset = 'exchanges', json_extract(doc, '$.included[*].attributes.content[*]'), outer_entries) AS series,
           flatten([json_extract(s, '$.attributes.values[*]') FOR s IN series]) AS entries,
           [json_type(doc, '$.included')] || [json_type(s, '$.attributes.values') FOR s IN series]
               || [json_type(e, '$.attributes.content') FOR e IN outer_entries IF dataset = 'exchanges'] AS list_types,
           [json_type(e) FOR e IN outer_entries || series || entries]
               || [json_type(e, '$.attributes') FOR e IN outer_entries || series] AS object_types,
           [json_type(e, '$.value') FOR e IN entries]
               || [json_type(e, '$.percentage') FOR e IN entries IF dataset = 'generation'] AS number_types
    FROM (SELECT DISTINCT * FROM payloads)
), counted AS (
    SELECT payload_id, count(*) AS points, min(day) AS first_day, max(day) AS last_day,
           least(count(label), count(day)) AS dated, count(second_of_day) AS timed, count(country) AS placed
    FROM (${body_points})
    GROUP BY ALL
)
SELECT payload_id, dataset, area_id, window_start, window_end, fetched_at, points, first_day, last_day,
       row_number() OVER (ORDER BY fetched_at, payload_id) AS turn,
       CASE WHEN dataset NOT IN (SELECT table_name FROM (${fact_tables})) THEN 'unknown_dataset'
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'blank_body'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
                 OR NOT list_has_all(['ARRAY', 'NULL'], list_types)
                 OR NOT list_has_all(['OBJECT', 'NULL'], object_types)
                 OR NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], number_types) THEN 'bad_json'
            WHEN dated < points OR (dataset = 'prices' AND timed < points)
                 OR (dataset = 'exchanges' AND placed < points) THEN 'bad_point'
            WHEN points IS NULL THEN 'empty'
            ELSE 'ok' END AS verdict
FROM shaped LEFT JOIN counted USING (payload_id)
