SELECT location_id, fetched_at::DATE AS date, count(*) OVER (PARTITION BY location_id, date) AS polls, fetched_at,
       temperature, pressure, humidity, voc, um025, um003, um005, um050, um100, pm1, pm10, um010, pm25
FROM {{usable_polls}}
WHERE landed_at < fetched_at::DATE + INTERVAL 26 HOUR
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, poll_id DESC) = 1
