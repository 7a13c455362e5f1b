SELECT location_id, parameter, observed_at,
       last(value ORDER BY fetched_at, poll_id, pos) AS value,
       last(unit ORDER BY fetched_at, poll_id, pos) AS unit,
       min(fetched_at) AS first_fetched_at,
       count(DISTINCT poll_id) AS polls
FROM {{poll_items}}
WHERE parameter IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
