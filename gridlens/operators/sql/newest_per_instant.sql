-- Price rows on the UTC timeline, one per area, series and instant.
SELECT area_id, series, id, price_eur_mwh AS price,
       day + to_seconds(second_of_day)
           - to_minutes(IF(utc_offset[1] = '-', -1, 1)
                        * (TRY_CAST(utc_offset[2:3] AS INT) * 60 + TRY_CAST(utc_offset[5:6] AS INT))) AS instant
FROM prices
WHERE day IS NOT NULL AND series IS NOT NULL AND price_eur_mwh IS NOT NULL
  AND second_of_day BETWEEN 0 AND 86399 AND regexp_full_match(utc_offset, '[+-]\d\d:\d\d')
QUALIFY id = max(id) OVER (PARTITION BY area_id, series, instant)
