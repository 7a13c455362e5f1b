SELECT poll_id, location_id, fetched_at, (fetched_at - INTERVAL 3 HOUR)::DATE AS day,
       country_name AS country, humidity, pm10, pm25, pm1
FROM {{usable_polls}} JOIN {{current_stations}} USING (location_id)
