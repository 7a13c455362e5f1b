WITH usual AS (
    SELECT location_id, parameter, lower(trim(unit)) AS known
    FROM {{poll_items}}
    WHERE (parameter = 'temperature' AND known IN ('c', 'f', 'k'))
       OR (parameter = 'pressure' AND known IN ('hpa', 'mb', 'pa'))
    GROUP BY location_id, parameter, known
    QUALIFY row_number() OVER (PARTITION BY location_id, parameter ORDER BY count(*) DESC, known) = 1
), converted AS (
    SELECT m.location_id, date, t.known AS temperature_unit, p.known AS pressure_unit,
           CASE t.known WHEN 'c' THEN temperature
                        WHEN 'f' THEN (temperature - 32) / 1.8
                        WHEN 'k' THEN temperature - 273.15 END AS celsius,
           CASE WHEN p.known = 'pa' THEN pressure / 100 WHEN p.known IS NOT NULL THEN pressure END AS hectopascals
    FROM aq_measurements m
    LEFT JOIN usual t ON t.location_id = m.location_id AND t.parameter = 'temperature'
    LEFT JOIN usual p ON p.location_id = m.location_id AND p.parameter = 'pressure'
)
SELECT location_id, date,
       CASE WHEN celsius BETWEEN -90 AND 60 THEN celsius END AS temperature_c, temperature_unit,
       CASE WHEN hectopascals BETWEEN 300 AND 1100 THEN hectopascals END AS pressure_hpa, pressure_unit
FROM converted
