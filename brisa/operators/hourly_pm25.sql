SELECT location_id, date, avg(pm25) AS pm25 FROM aq_measurements WHERE pm25 >= 0 GROUP BY ALL
