WITH produced AS (
    SELECT area_id, day, source, arg_max(value_mwh, id) AS generation_mwh
    FROM generation WHERE day IS NOT NULL AND source IS NOT NULL GROUP BY ALL HAVING generation_mwh > 0
), emitted AS (
    SELECT area_id, day, series AS source, arg_max(value, id) AS reported
    FROM emissions WHERE value IS NOT NULL GROUP BY ALL
), factors AS (
    SELECT area_id, source, median(reported / generation_mwh) AS factor, count(*)::INT AS training_days
    FROM produced JOIN emitted USING (area_id, day, source) GROUP BY ALL HAVING training_days >= 5
)
SELECT area_id, day, source, generation_mwh, factor, training_days, factor * generation_mwh AS estimated_emissions
FROM produced JOIN factors USING (area_id, source) ANTI JOIN emitted USING (area_id, day, source)
