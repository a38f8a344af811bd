WITH keyed AS (
    SELECT *, day IS NOT NULL AND label IS NOT NULL AND (table_name <> 'exchanges' OR country IS NOT NULL)
              AND (table_name <> 'prices' OR (second_of_day IS NOT NULL AND utc_offset IS NOT NULL)) AS complete,
           IF(complete, (day, label, country, second_of_day, utc_offset), NULL) AS key,
           count(*) OVER same_key AS copies, count(DISTINCT [measure]) OVER same_key AS measures
    FROM (${fact_rows})
    WINDOW same_key AS (PARTITION BY table_name, area_id, day, label, country, second_of_day, utc_offset)
)
SELECT table_name, area_id, count(*) AS row_count, count(*) FILTER (NOT complete) AS null_key_rows,
       count(*) FILTER (measure IS NULL) AS null_measure_rows, count(DISTINCT key) AS distinct_keys,
       count(DISTINCT key) FILTER (copies > 1) AS repeated_keys,
       count(DISTINCT key) FILTER (measures > 1) AS conflicting_keys
FROM keyed
GROUP BY ALL
