WITH variants AS MATERIALIZED (${label_variants}
), respelled AS (
    SELECT f.table_name, id, area_id, day, second_of_day, utc_offset, measure,
           coalesce(l.usual_label, f.label) AS label, coalesce(c.usual_label, f.country) AS country,
           coalesce(l.usual_label <> f.label OR c.usual_label <> f.country, false) AS is_respelled
    FROM (${fact_rows}) AS f
    LEFT JOIN (FROM variants WHERE column_name <> 'country') AS l ON l.table_name = f.table_name AND l.label = f.label
    LEFT JOIN (FROM variants WHERE column_name = 'country') AS c ON c.label = f.country
), checked AS (
    SELECT *,
           CASE WHEN (day IS NOT NULL AND trim(label, ' ') <> ''
                      AND (table_name <> 'exchanges' OR trim(country, ' ') <> '')
                      AND (table_name <> 'prices' OR (second_of_day BETWEEN 0 AND 86399
                           AND regexp_full_match(utc_offset, '[+-][0-9][0-9]:[0-9][0-9]')))) IS NOT TRUE THEN 'bad_key'
                WHEN measure IS NULL THEN 'no_measure' END AS fault
    FROM respelled
), judged AS (
    SELECT *, coalesce(fault, IF(id < max(id) OVER same_key, 'superseded', 'kept')) AS outcome
    FROM checked
    WINDOW same_key AS (PARTITION BY table_name, area_id, day, second_of_day, utc_offset, country, label, fault)
)
SELECT table_name, area_id, year(day) * 100 + month(day) AS month, outcome, count(*) AS row_count,
       count(*) FILTER (is_respelled) AS respelled_rows, min(id) AS min_id, max(id) AS max_id, sum(measure) AS value_sum
FROM judged
GROUP BY ALL
