SELECT location_id, name, city, date, humidity, pm10, pm25, pm1
FROM aq_measurements JOIN locations USING (location_id)
WHERE date >= TIMESTAMP '2024-01-08' AND date < TIMESTAMP '2024-01-15'
