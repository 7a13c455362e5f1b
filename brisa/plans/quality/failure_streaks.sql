WITH polls AS (
    SELECT DISTINCT poll_id, location_id, fetched_at, reason FROM {{parsed_latest_polls}}
), ordered AS (
    SELECT *, row_number() OVER in_order AS place,
           count(*) FILTER (reason IS NULL) OVER in_order AS successes,
           lead(fetched_at) OVER in_order AS next_at
    FROM polls
    WINDOW in_order AS (PARTITION BY location_id ORDER BY fetched_at, poll_id)
)
SELECT arg_min(poll_id, place) AS first_poll_id, location_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS polls,
       count(*) FILTER (reason = 'http_error') AS http_errors,
       arg_max_null(next_at, place) AS recovered_at
FROM ordered
WHERE reason IS NOT NULL
GROUP BY location_id, successes
HAVING count(*) >= 3
