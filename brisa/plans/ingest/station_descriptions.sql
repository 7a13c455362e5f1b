-- One usable description per station and instant.
SELECT id, fetched_at, name, country, city, sensor_type, longitude, latitude
FROM {{parsed_location_polls}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY poll_id DESC) = 1
