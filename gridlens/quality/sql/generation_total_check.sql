WITH days AS (
    SELECT area_id, day, count(*) FILTER (is_total) AS totals,
           sum(value_mwh::DECIMAL(24, 6)) FILTER (NOT is_total) AS detail,
           sum(value_mwh::DECIMAL(24, 6)) FILTER (is_total) AS stated,
           sum(share::DECIMAL(24, 6)) FILTER (NOT is_total) AS shares
    FROM (SELECT *, lower(source) = 'generación total' AS is_total FROM generation)
    WHERE day IS NOT NULL AND source IS NOT NULL AND value_mwh IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, day,
       CASE WHEN detail IS NULL THEN 'no_detail' WHEN totals = 0 THEN 'no_total' WHEN totals > 1 THEN 'several_totals'
            WHEN 1000 * abs(detail - stated) > abs(stated) THEN 'sum_off'
            WHEN shares IS NULL OR shares NOT BETWEEN 0.995 AND 1.005 THEN 'shares_off' END AS finding,
       detail::DOUBLE AS detail_mwh, stated::DOUBLE AS stated_mwh, shares::DOUBLE AS share_sum
FROM days
WHERE finding IS NOT NULL
