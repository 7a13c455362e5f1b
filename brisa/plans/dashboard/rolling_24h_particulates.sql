WITH hourly AS (
    SELECT location_id, date, avg(pm25) FILTER (pm25 >= 0) AS pm25, avg(pm10) FILTER (pm10 >= 0) AS pm10
    FROM aq_measurements
    GROUP BY ALL
)
SELECT location_id, date,
       count(pm25) OVER last_day AS pm25_hours, avg(pm25) OVER last_day AS pm25_mean,
       count(pm10) OVER last_day AS pm10_hours, avg(pm10) OVER last_day AS pm10_mean
FROM hourly
WINDOW last_day AS (PARTITION BY location_id ORDER BY date RANGE INTERVAL 23 HOUR PRECEDING)
