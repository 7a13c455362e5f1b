-- The winning poll of each registered station and hour.
SELECT *, date_trunc('hour', fetched_at) AS date
FROM {{usable_polls}}
WHERE registered
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, poll_id DESC) = 1
