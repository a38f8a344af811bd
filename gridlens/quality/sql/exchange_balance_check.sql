WITH days AS (
    SELECT area_id, day, country,
           sum(IF(lower(flow) = 'exportación', value_mwh, 0)::DECIMAL(24, 6)) AS sent,
           sum(IF(lower(flow) = 'importación', value_mwh, 0)::DECIMAL(24, 6)) AS received,
           sum(value_mwh::DECIMAL(24, 6)) FILTER (lower(flow) = 'saldo') AS net
    FROM exchanges
    WHERE day IS NOT NULL AND country IS NOT NULL AND value_mwh IS NOT NULL
      AND lower(flow) IN ('exportación', 'importación', 'saldo')
    GROUP BY ALL
)
SELECT area_id, day, country,
       CASE WHEN sent > 0 OR received < 0 THEN 'wrong_sign' WHEN net IS NULL THEN 'no_balance'
            WHEN abs(sent + received - net) > 0.5 THEN 'balance_off' END AS finding,
       sent::DOUBLE AS export_mwh, received::DOUBLE AS import_mwh, net::DOUBLE AS balance_mwh
FROM days
WHERE finding IS NOT NULL
