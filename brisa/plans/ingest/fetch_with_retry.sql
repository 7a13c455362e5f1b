WITH requests AS (
    SELECT location_id, unnest(['locations', 'latest']) AS endpoint
    FROM (SELECT DISTINCT location_id FROM station_registry)
), tries AS (
    SELECT *, unnest([1, 2, 3]) AS attempt FROM requests
)
SELECT location_id, endpoint, 'https://aire.example/v2/' || endpoint || '/' || location_id AS url,
       attempt AS attempts, status_code, body
FROM tries LEFT JOIN api_responses USING (location_id, endpoint, attempt)
WHERE status_code = 200 OR attempt = 3
QUALIFY row_number() OVER (PARTITION BY location_id, endpoint ORDER BY attempt) = 1
