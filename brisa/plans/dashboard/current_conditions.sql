SELECT location_id, parameter, date, value,
       date_diff('hour', date, (SELECT max(date) FROM aq_measurements)) AS age_hours,
       name, country_name AS country, longitude, latitude
FROM {{measurement_cells}} LEFT JOIN {{current_stations}} USING (location_id)
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, parameter ORDER BY date DESC, value DESC) = 1
