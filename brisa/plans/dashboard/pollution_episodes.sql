WITH polluted AS (
    SELECT location_id, date, max(pm25) AS level FROM aq_measurements GROUP BY ALL HAVING level > 35
), numbered AS (
    SELECT *, date - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY date)) AS run FROM polluted
)
SELECT location_id, min(date) AS first_date, max(date) AS last_date, count(*) AS hours,
       max(level) AS peak_pm25, first(date ORDER BY level DESC, date) AS peak_date
FROM numbered
GROUP BY location_id, run
HAVING count(*) >= 3
