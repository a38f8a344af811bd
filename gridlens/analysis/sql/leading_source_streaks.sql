WITH leaders AS (
    SELECT area_id, day, source, sum(value_mwh::DECIMAL(24, 6)) AS output
    FROM (${source_output})
    GROUP BY area_id, day, source
    QUALIFY row_number() OVER (PARTITION BY area_id, day ORDER BY output DESC, source) = 1
), marked AS (
    SELECT *, lag((day + 1, source)) OVER (PARTITION BY area_id ORDER BY day) IS DISTINCT FROM (day, source) AS starts
    FROM leaders
)
SELECT area_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, source, sum(output)::DOUBLE AS mwh
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY area_id ORDER BY day) AS streak FROM marked)
GROUP BY area_id, source, streak
