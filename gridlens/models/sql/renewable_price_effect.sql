WITH shares AS (
    SELECT area_id, day, 100 * sum(IF(renewable, value_mwh, 0)) / sum(value_mwh) AS pct
    FROM (${source_output})
    GROUP BY ALL
    HAVING sum(value_mwh) > 0
), fits AS (
    SELECT area_id, year(day)::INT AS year, count(*)::INT AS days,
           IF(count(*) >= 5 AND max(pct) - min(pct) >= 1e-6 AND max(price) - min(price) >= 1e-6,
              {slope: regr_slope(price, pct), intercept: regr_intercept(price, pct), r_squared: regr_r2(price, pct)},
              NULL) AS fit
    FROM shares JOIN (${daily_spot_prices}) USING (area_id, day)
    GROUP BY 1, 2
)
SELECT area_id, year, days, fit.* FROM fits
