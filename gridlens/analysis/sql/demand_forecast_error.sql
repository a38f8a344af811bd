WITH newest AS (
    SELECT area_id, day, lower(series) AS kind, arg_max(value_mwh, id) AS mwh FROM demand GROUP BY ALL
)
SELECT area_id, year(day)::INT AS year, count(*)::INT AS days, avg(abs(f.mwh - r.mwh)) AS mae_mwh,
       sqrt(avg((f.mwh - r.mwh) ** 2)) AS rmse_mwh, 100 * avg(abs(f.mwh - r.mwh) / r.mwh) AS mape_pct,
       100 * sum(f.mwh) / sum(r.mwh) AS forecast_pct_of_real
FROM newest AS r JOIN newest AS f USING (area_id, day)
WHERE r.kind = 'demanda' AND f.kind = 'demanda prevista' AND r.mwh > 0 AND f.mwh IS NOT NULL
GROUP BY ALL
