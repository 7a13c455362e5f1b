SELECT 'locations' AS endpoint, poll_id, location_id, fetched_at, attempts, status_code, reason
FROM {{parsed_location_polls}}
UNION ALL
SELECT 'latest', poll_id, location_id, fetched_at, attempts, status_code, reason
FROM {{parsed_latest_polls}}
