SELECT location_id, (date - INTERVAL 3 HOUR)::DATE AS day, avg(pm25) AS pm25 FROM {{hourly_pm25}} GROUP BY ALL
