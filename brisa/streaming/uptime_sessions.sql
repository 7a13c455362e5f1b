WITH spaced AS (
    SELECT location_id, fetched_at,
           fetched_at > lag(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) + INTERVAL 3 HOUR AS apart
    FROM {{usable_polls}}
), numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY location_id ORDER BY fetched_at) AS session FROM spaced
)
SELECT location_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS polls
FROM numbered
GROUP BY location_id, session
