SELECT location_id, date, (date - INTERVAL 3 HOUR)::DATE AS day,
       coalesce(c.name, l.country) AS country, humidity, pm10, pm25, pm1
FROM aq_measurements JOIN locations l USING (location_id) LEFT JOIN country_names c ON c.code = l.country
