WITH peaks AS (
    SELECT location_id, (date - INTERVAL 3 HOUR)::DATE AS day,
           max(pm25) AS peak_pm25, first(date ORDER BY pm25 DESC, date) AS peak_date
    FROM aq_measurements
    WHERE pm25 >= 0
    GROUP BY ALL
)
SELECT day, country_name AS country,
       (row_number() OVER (PARTITION BY day, country_name ORDER BY peak_pm25 DESC, location_id))::INTEGER AS place,
       location_id, name, peak_pm25, peak_date
FROM peaks JOIN {{current_stations}} USING (location_id)
QUALIFY place <= 10
