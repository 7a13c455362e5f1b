SELECT location_id, fetched_at::DATE AS date,
       temperature, pressure, humidity, voc, um025, um003, um005, um050, um100, pm1, pm10, um010, pm25
FROM {{usable_polls}}
WHERE registered
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, poll_id DESC) = 1
