SELECT DISTINCT endpoint, poll_id, location_id, label, fetched_at, status_code, reason
FROM {{poll_outcomes}}
LEFT JOIN (SELECT location_id, min(label) AS label FROM station_registry GROUP BY ALL) USING (location_id)
WHERE reason IS NOT NULL
