-- The measurement table cell by cell, nulls included.
SELECT * FROM aq_measurements UNPIVOT INCLUDE NULLS (value FOR parameter IN (
    temperature, pressure, humidity, voc, um025, um003, um005, um050, um100, pm1, pm10, um010, pm25))
