WITH versions AS (
    SELECT dataset, area_id, (day, second_of_day, utc_offset, country, label) AS key, day, turn, fetched_at,
           last(measure ORDER BY position) AS measure
    FROM (${usable_points})
    GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER history > 1 AS refetched,
           refetched AND measure IS DISTINCT FROM lag(measure) OVER history AS revised,
           abs(measure - lag(measure) OVER history) AS change
    FROM versions
    WINDOW history AS (PARTITION BY dataset, area_id, key ORDER BY turn)
)
SELECT dataset, area_id, count(DISTINCT key) AS key_count, count(DISTINCT key) FILTER (refetched) AS refetched_keys,
       count(DISTINCT key) FILTER (revised) AS revised_keys, count(*) FILTER (revised) AS revisions,
       coalesce(sum(change), 0) AS abs_change_sum, (max(fetched_at::DATE - day) FILTER (revised))::INT AS max_delay_days
FROM compared
GROUP BY ALL
