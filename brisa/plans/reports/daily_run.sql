SELECT coalesce(c.name, l.country) AS country, humidity, pm10, pm25, pm1
FROM {{load_measurements}} m
JOIN {{load_stations}} l USING (location_id)
LEFT JOIN country_names c ON c.code = l.country
WHERE (date - INTERVAL 3 HOUR)::DATE = DATE '2024-01-15'
