-- The most recently updated row of each station, with its country's display name.
SELECT l.*, coalesce(c.name, l.country) AS country_name
FROM locations l LEFT JOIN country_names c ON c.code = l.country
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id
    ORDER BY last_updated DESC NULLS LAST, l.name DESC NULLS LAST, l.country DESC NULLS LAST,
             city DESC NULLS LAST, sensor_type DESC NULLS LAST,
             longitude DESC NULLS LAST, latitude DESC NULLS LAST) = 1
