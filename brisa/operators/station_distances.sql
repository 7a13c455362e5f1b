-- By brute force, the pairs of placed stations up to ten kilometres apart, each with itself too.
WITH placed AS {{placed_stations}}
SELECT a.location_id, b.location_id AS other_id, a.sensor_type, b.sensor_type AS other_type,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
WHERE km <= 10
