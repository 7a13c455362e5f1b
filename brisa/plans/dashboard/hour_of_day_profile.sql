WITH local AS (
    SELECT *, date - INTERVAL 3 HOUR AS clock, avg(pm25) OVER (PARTITION BY location_id) AS overall
    FROM {{hourly_pm25}}
)
SELECT location_id, isodow(clock) >= 6 AS weekend, hour(clock)::INTEGER AS local_hour,
       count(*) AS hours, avg(pm25) AS mean_pm25, avg(pm25) / nullif(max(overall), 0) AS relative_level
FROM local
GROUP BY ALL
