WITH hourly AS (
    SELECT location_id, date, parameter, avg(value) AS value
    FROM aq_measurements UNPIVOT (value FOR parameter IN (pm25, pm10))
    WHERE value >= 0
    GROUP BY ALL
), days AS (
    SELECT location_id, parameter, CASE WHEN count(*) >= 18 THEN round(avg(value), 9) END AS mean
    FROM hourly
    GROUP BY location_id, parameter, (date - INTERVAL 3 HOUR)::DATE
)
SELECT location_id, parameter, (CASE parameter WHEN 'pm25' THEN 15 ELSE 45 END)::DOUBLE AS daily_limit,
       count(*) AS days_measured,
       count(mean) AS days_judged,
       count(*) FILTER (mean > CASE parameter WHEN 'pm25' THEN 15 ELSE 45 END) AS days_above,
       max(mean) AS worst_mean
FROM days
GROUP BY location_id, parameter
