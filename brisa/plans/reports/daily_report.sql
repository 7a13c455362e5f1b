SELECT country, humidity, pm10, pm25, pm1 FROM {{labelled_readings}} WHERE day = DATE '2024-01-15'
