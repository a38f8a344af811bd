SELECT table_name, area_id, year(day)::INT AS year, count(*)::INT AS days,
       (count(*) FILTER (lag <= 0))::INT AS provisional_days, (count(*) FILTER (lag > 7))::INT AS late_days,
       median(lag)::DOUBLE AS median_lag_days, max(lag)::INT AS max_lag_days
FROM (SELECT table_name, area_id, day, max(loaded_at)::DATE - day AS lag FROM (${fact_rows}) GROUP BY 1, 2, 3)
WHERE lag IS NOT NULL
GROUP BY ALL
