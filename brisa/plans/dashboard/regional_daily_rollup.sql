SELECT day,
       CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, city, count(*) AS stations, avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM {{daily_pm25}} JOIN {{current_stations}} USING (location_id)
GROUP BY day, ROLLUP (country, city)
