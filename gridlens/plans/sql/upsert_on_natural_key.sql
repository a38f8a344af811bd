WITH batch AS (
    SELECT area_id, day, label AS series, last(measure ORDER BY turn, position) AS fetched, true AS is_fetched
    FROM (${usable_points})
    WHERE dataset = 'emissions'
    GROUP BY ALL
), merged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'inserted' WHEN is_fetched AND fetched IS DISTINCT FROM value THEN 'updated'
                   ELSE 'unchanged' END AS action
    FROM emissions FULL JOIN batch USING (area_id, day, series)
)
SELECT id AS kept_id, area_id, day, series, IF(is_fetched, fetched, merged.value) AS value,
       IF(action = 'updated', merged.value, NULL) AS old_value, action
FROM merged
