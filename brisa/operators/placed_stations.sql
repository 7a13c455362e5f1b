SELECT * FROM {{current_stations}} WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
