SELECT endpoint, poll_id, fetched_at::DATE AS day,
       location_id, fetched_at, landed_at, attempts, status_code, body
FROM (SELECT 'locations' AS endpoint, * FROM location_payloads UNION SELECT 'latest', * FROM latest_payloads)
