WITH batch AS {{polled_stations}}
SELECT * FROM locations ANTI JOIN batch USING (location_id)
UNION ALL
SELECT * FROM batch
