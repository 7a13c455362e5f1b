SELECT * EXCLUDE (country_name)
FROM {{current_stations}}
JOIN (SELECT location_id, count(*) - 1 AS removed FROM locations GROUP BY ALL) USING (location_id)
