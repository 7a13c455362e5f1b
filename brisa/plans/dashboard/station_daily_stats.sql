WITH merged AS {{upsert_staged_measurements}}, hourly AS (
    SELECT location_id, date, parameter, avg(value) AS value
    FROM merged UNPIVOT (value FOR parameter IN (humidity, pm10, pm25, pm1))
    WHERE value >= 0
    GROUP BY ALL
)
SELECT location_id, (date - INTERVAL 3 HOUR)::DATE AS day, parameter,
       count(*) AS hours, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM hourly
GROUP BY ALL
