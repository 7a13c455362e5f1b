SELECT *, count(*) OVER (PARTITION BY location_id, date) - 1 AS removed
FROM aq_measurements
QUALIFY row_number() OVER (
    PARTITION BY location_id, date
    ORDER BY list_count([temperature, pressure, humidity, voc, um025, um003, um005,
                         um050, um100, pm1, pm10, um010, pm25]) DESC,
             temperature DESC NULLS LAST,
             pressure DESC NULLS LAST,
             humidity DESC NULLS LAST,
             voc DESC NULLS LAST,
             um025 DESC NULLS LAST,
             um003 DESC NULLS LAST,
             um005 DESC NULLS LAST,
             um050 DESC NULLS LAST,
             um100 DESC NULLS LAST,
             pm1 DESC NULLS LAST,
             pm10 DESC NULLS LAST,
             um010 DESC NULLS LAST,
             pm25 DESC NULLS LAST) = 1
