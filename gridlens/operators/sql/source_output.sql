-- Complete generation rows of real sources.
SELECT *,
       lower(source) IN ('eólica', 'hidráulica', 'solar térmica', 'solar fotovoltaica',
                         'otras renovables', 'residuos renovables') AS renewable
FROM generation
WHERE day IS NOT NULL AND value_mwh IS NOT NULL AND lower(source) <> 'generación total'
