WITH polls AS (
    SELECT DISTINCT poll_id, fetched_at, landed_at, attempts, reason FROM {{parsed_latest_polls}}
), windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM polls
)
SELECT window_start,
       count(*) AS polls,
       count(*) FILTER (reason = 'http_error') AS http_errors,
       count(*) FILTER (reason <> 'http_error') AS bad_bodies,
       count(*) FILTER (attempts > 1) AS retried,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_polls
FROM windowed
GROUP BY ALL
