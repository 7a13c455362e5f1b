WITH observed AS {{hourly_pm25}}, clock AS (
    SELECT location_id, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS date
    FROM observed
    GROUP BY location_id
), framed AS (
    SELECT c.*, a.pm25 AS before, b.pm25 AS after,
           date_diff('hour', a.date, c.date) AS step, date_diff('hour', a.date, b.date) AS span
    FROM clock c
    ASOF JOIN observed a ON a.location_id = c.location_id AND a.date <= c.date
    ASOF JOIN observed b ON b.location_id = c.location_id AND b.date >= c.date
)
SELECT location_id, date,
       CASE WHEN span = 0 THEN before WHEN span <= 4 THEN before + (after - before) * step / span END AS pm25,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 4 THEN 'interpolated' ELSE 'missing' END AS origin
FROM framed
