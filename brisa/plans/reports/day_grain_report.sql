SELECT location_id, country_name AS country, humidity, pm10, pm25, pm1
FROM {{load_measurements_by_day}} JOIN {{current_stations}} USING (location_id)
WHERE date = DATE '2024-01-15'
