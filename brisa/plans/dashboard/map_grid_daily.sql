SELECT day, floor(longitude * 4)::INTEGER AS cell_x, floor(latitude * 4)::INTEGER AS cell_y,
       count(*) AS stations, avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM {{daily_pm25}} JOIN {{placed_stations}} USING (location_id)
GROUP BY ALL
