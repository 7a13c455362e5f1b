-- The station row from the winning description of each id.
SELECT id AS location_id, name, country, city, sensor_type, longitude, latitude, last_updated
FROM {{parsed_location_polls}} polls
WHERE reason IS NULL AND polls.location_id IN (SELECT location_id FROM station_registry)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, poll_id DESC) = 1
