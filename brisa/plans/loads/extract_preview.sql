(SELECT 'stations' AS section, * FROM {{polled_stations}} ORDER BY location_id LIMIT 5)
UNION ALL BY NAME
(SELECT 'measurements' AS section, location_id, date::DATE AS date,
        temperature, pressure, humidity, voc, um025, um003, um005, um050, um100, pm1, pm10, um010, pm25
 FROM {{newest_station_polls}} ORDER BY location_id LIMIT 5)
