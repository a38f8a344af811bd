SELECT id, area_id, day, second_of_day, utc_offset, series, price_eur_mwh, count(*) OVER same_point AS copies,
       count(DISTINCT [price_eur_mwh]) OVER same_point > 1 AS conflicting
FROM prices
WINDOW same_point AS (
    PARTITION BY area_id, day, second_of_day, utc_offset, series,
                 IF(day IS NULL OR second_of_day IS NULL OR utc_offset IS NULL OR series IS NULL, id, NULL))
QUALIFY id = max(id) OVER same_point
