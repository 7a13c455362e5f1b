WITH hourly AS (
    SELECT location_id, parameter, date, max(value) AS value
    FROM {{measurement_cells}}
    WHERE parameter IN ('humidity', 'pm10', 'pm25', 'pm1') AND value IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, parameter ORDER BY date)
              - row_number() OVER (PARTITION BY location_id, parameter, value ORDER BY date) AS run
    FROM hourly
)
SELECT location_id, parameter, min(date) AS first_date, max(date) AS last_date, value, count(*) AS hours
FROM numbered
GROUP BY location_id, parameter, value, run
HAVING count(*) >= 6
