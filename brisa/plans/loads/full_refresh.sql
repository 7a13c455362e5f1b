SELECT location_id, name, country, city, sensor_type, longitude, latitude, last_updated, date,
       temperature, pressure, humidity, voc, um025, um003, um005, um050, um100, pm1, pm10, um010, pm25
FROM {{polled_stations}} FULL JOIN {{newest_station_polls}} USING (location_id)
