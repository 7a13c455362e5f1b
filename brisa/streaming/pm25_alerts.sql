-- Low readings cut a station's readings into stretches; an alert is a stretch from its first high one on.
WITH ordered AS (
    SELECT poll_id, location_id, fetched_at, pm25,
           row_number() OVER in_order AS place,
           count(*) FILTER (pm25 < 35) OVER in_order AS stretch,
           lead(fetched_at) OVER in_order AS next_at
    FROM {{usable_polls}}
    WHERE pm25 >= 0
    WINDOW in_order AS (PARTITION BY location_id ORDER BY fetched_at, poll_id)
), alerted AS (
    SELECT * FROM ordered QUALIFY max(pm25) OVER (PARTITION BY location_id, stretch ORDER BY place) > 55
)
SELECT arg_min(poll_id, place) AS opening_poll_id, location_id,
       min(fetched_at) AS opened_at,
       arg_max_null(next_at, place) AS closed_at,
       count(*) AS readings,
       max(pm25) AS peak_pm25
FROM alerted
GROUP BY location_id, stretch
