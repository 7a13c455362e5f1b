WITH days AS {{daily_pm25}}
SELECT own.location_id, own.day, own.pm25,
       count(other.pm25) AS neighbours,
       median(other.pm25) AS neighbour_pm25,
       own.pm25 / nullif(median(other.pm25), 0) AS ratio
FROM days own
JOIN {{station_distances}} near ON near.location_id = own.location_id AND near.km <= 5
LEFT JOIN days other
       ON other.location_id = near.other_id AND other.day = own.day AND other.location_id <> own.location_id
GROUP BY own.location_id, own.day, own.pm25
