WITH ages AS (
    SELECT location_id, fetched_at, epoch_us(fetched_at) - epoch_us(max(observed_at)) AS micros
    FROM {{poll_items}}
    GROUP BY poll_id, location_id, fetched_at
)
SELECT location_id, fetched_at::DATE AS day,
       count(*) AS polls,
       count(*) - count(micros) AS undated,
       count(*) FILTER (micros > 3 * 3600 * 1e6) AS stale,
       floor(max(micros) / 1e6)::BIGINT AS max_age_seconds
FROM ages
GROUP BY ALL
