-- Every entry of every values list of the bodies that are JSON, sound or not, numbered in body order.
WITH outer_lists AS (
    SELECT payload_id, dataset, json_extract(TRY_CAST(body AS JSON), '$.included[*]') AS entries
    FROM (SELECT DISTINCT * FROM payloads)
), outer_entries AS (
    SELECT payload_id, dataset, unnest(entries) AS entry, generate_subscripts(entries, 1) AS i FROM outer_lists
), series_lists AS (
    SELECT payload_id, dataset, i,
           IF(dataset = 'exchanges', json_extract_string(entry, '$.attributes.title'), NULL) AS border,
           IF(dataset = 'exchanges', json_extract(entry, '$.attributes.content[*]'), [entry]) AS entries
    FROM outer_entries
), point_lists AS (
    SELECT * EXCLUDE (entry), json_extract_string(entry, '$.attributes.title') AS label,
           json_extract(entry, '$.attributes.values[*]') AS entries
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS j FROM series_lists)
), point_entries AS (
    SELECT *, json_extract_string(entry, '$.datetime') AS stamp
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS k FROM point_lists)
)
SELECT payload_id, row_number() OVER (PARTITION BY payload_id ORDER BY i, j, k) AS position, label,
       upper(border[1]) || lower(border[2:]) AS country,
       IF(regexp_matches(stamp, '^\d{4}-\d\d-\d\d'), TRY_CAST(stamp[1:10] AS DATE), NULL) AS day,
       IF(dataset = 'prices' AND regexp_full_match(stamp[12:19], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
          epoch(TRY_CAST(stamp[12:19] AS TIME))::INT, NULL) AS second_of_day,
       IF(dataset = 'prices', substr(stamp, 24, 6), NULL) AS utc_offset,
       TRY_CAST(json_extract_string(entry, '$.value') AS DOUBLE) AS measure,
       TRY_CAST(json_extract_string(entry, '$.percentage') AS DOUBLE) AS share
FROM point_entries
