-- Whole millionths, and their halves and quarters, are exact as doubles.
WITH centred AS (
    SELECT *, round(price_eur_mwh * 1e6) AS micros, median(micros) OVER same_month AS middle
    FROM prices
    WHERE day IS NOT NULL AND series IS NOT NULL AND price_eur_mwh IS NOT NULL
    WINDOW same_month AS (PARTITION BY area_id, series, last_day(day))
    QUALIFY count(*) OVER same_month >= 24
), scaled AS (
    SELECT *, median(abs(micros - middle)) OVER (PARTITION BY area_id, series, last_day(day)) AS usual FROM centred
)
SELECT id, area_id, series, day, price_eur_mwh, middle / 1e6 AS median_price, usual / 1e6 AS spread,
       (micros - middle) / usual AS score
FROM scaled
WHERE usual > 0 AND abs(micros - middle) > 8 * usual
