SELECT location_id, date,
       temperature, pressure, humidity, voc, um025, um003, um005, um050, um100, pm1, pm10, um010, pm25
FROM {{newest_hourly_polls}} ANTI JOIN aq_measurements USING (location_id, date)
WHERE date <= (SELECT max(date) FROM aq_measurements)
