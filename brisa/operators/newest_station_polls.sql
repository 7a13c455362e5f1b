-- The winning poll of each registered station.
SELECT *, date_trunc('hour', fetched_at) AS date
FROM {{usable_polls}}
WHERE registered
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, poll_id DESC) = 1
