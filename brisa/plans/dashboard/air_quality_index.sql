WITH hours AS (
    SELECT location_id, date, avg(pm25) FILTER (pm25 >= 0) AS pm25, avg(pm10) FILTER (pm10 >= 0) AS pm10
    FROM aq_measurements GROUP BY ALL
), windows AS (
    SELECT hours.location_id, hours.date, parameter, value, date_diff('hour', earlier.date, hours.date) AS age,
        CASE WHEN max(value) OVER w = 0 THEN 1 ELSE greatest(min(value) OVER w / max(value) OVER w, 0.5) END AS fade
    FROM hours JOIN (UNPIVOT hours ON pm25, pm10 INTO NAME parameter VALUE value) AS earlier
        ON earlier.location_id = hours.location_id AND earlier.date BETWEEN hours.date - INTERVAL 11 HOUR AND hours.date
    WINDOW w AS (PARTITION BY hours.location_id, hours.date, parameter)
), nowcasts AS (
    SELECT location_id, date, parameter, sum(value * fade ** age) / sum(fade ** age) AS nowcast
    FROM windows GROUP BY ALL HAVING count(*) FILTER (age < 3) >= 2
), indices AS (
    SELECT *, [0, 50, 100, 150, 200, 300, 500] AS levels,
        IF(parameter = 'pm25', [0, 9, 35.4, 55.4, 125.4, 225.4, 325.4], [0, 54, 154, 254, 354, 424, 604])::DOUBLE[] AS marks
    FROM nowcasts
), segments AS (
    SELECT *, least(len([mark FOR mark IN marks IF mark <= nowcast]), 6) AS i FROM indices
)
SELECT location_id, date, max(nowcast) FILTER (parameter = 'pm25') AS pm25_nowcast,
    max(nowcast) FILTER (parameter = 'pm10') AS pm10_nowcast,
    max(levels[i] + (nowcast - marks[i]) * (levels[i + 1] - levels[i]) / (marks[i + 1] - marks[i])) AS aqi
FROM hours LEFT JOIN segments USING (location_id, date) GROUP BY ALL
