WITH months AS (
    SELECT payload_id, area_id, window_start, window_end
    FROM (${calendar_responses}) WHERE is_last AND dataset = 'prices'
), fetched AS (
    SELECT {area_id: area_id, day: day, second_of_day: second_of_day, utc_offset: utc_offset, series: label} AS key,
           last(measure ORDER BY position) AS new_price
    FROM months JOIN (${body_points}) USING (payload_id)
    WHERE day BETWEEN window_start AND window_end
    GROUP BY ALL
), kept AS (
    SELECT {area_id: area_id, day: day, second_of_day: second_of_day, utc_offset: utc_offset, series: series} AS key,
           max(id) AS stored_id, last(price_eur_mwh ORDER BY id) AS old_price
    FROM months JOIN prices USING (area_id)
    WHERE day BETWEEN window_start AND window_end
    GROUP BY ALL
)
SELECT unnest(coalesce(kept.key, fetched.key)),
       CASE WHEN kept.key IS NULL THEN 'added' WHEN fetched.key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       stored_id, old_price, new_price
FROM kept FULL JOIN fetched ON kept.key IS NOT DISTINCT FROM fetched.key
WHERE kept.key IS NULL OR fetched.key IS NULL OR old_price IS DISTINCT FROM new_price
