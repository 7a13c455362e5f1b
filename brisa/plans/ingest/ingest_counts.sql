SELECT endpoint, fetched_at::DATE AS day,
       CASE WHEN registered THEN coalesce(reason, 'accepted') ELSE 'unregistered' END AS outcome,
       count(*) AS rows_read,
       count(DISTINCT poll_id) AS polls,
       count(DISTINCT location_id) AS stations,
       count(DISTINCT poll_id) FILTER (attempts > 1) AS retried
FROM {{poll_outcomes}}
LEFT JOIN (SELECT DISTINCT location_id, true AS registered FROM station_registry) USING (location_id)
GROUP BY ALL
