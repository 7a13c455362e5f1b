WITH expected AS {{newest_hourly_polls}}, keys AS (
    SELECT location_id, date,
           bool_or(e.date IS NOT NULL) AS polled,
           bool_or(m.date IS NOT NULL) AS stored,
           bool_or(e.temperature IS NOT DISTINCT FROM m.temperature AND
                   e.pressure IS NOT DISTINCT FROM m.pressure AND
                   e.humidity IS NOT DISTINCT FROM m.humidity AND
                   e.voc IS NOT DISTINCT FROM m.voc AND
                   e.um025 IS NOT DISTINCT FROM m.um025 AND
                   e.um003 IS NOT DISTINCT FROM m.um003 AND
                   e.um005 IS NOT DISTINCT FROM m.um005 AND
                   e.um050 IS NOT DISTINCT FROM m.um050 AND
                   e.um100 IS NOT DISTINCT FROM m.um100 AND
                   e.pm1 IS NOT DISTINCT FROM m.pm1 AND
                   e.pm10 IS NOT DISTINCT FROM m.pm10 AND
                   e.um010 IS NOT DISTINCT FROM m.um010 AND
                   e.pm25 IS NOT DISTINCT FROM m.pm25) AS equal
    FROM expected e FULL JOIN aq_measurements m USING (location_id, date)
    GROUP BY ALL
)
SELECT date,
       count(*) FILTER (polled AND stored AND equal) AS matching,
       count(*) FILTER (polled AND stored AND NOT equal) AS differing,
       count(*) FILTER (NOT stored) AS not_stored,
       count(*) FILTER (NOT polled) AS not_polled
FROM keys
GROUP BY date
HAVING bool_or(polled) AND bool_or(stored)
