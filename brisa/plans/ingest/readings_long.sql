SELECT poll_id, pos::INTEGER AS pos, location_id, fetched_at, parameter, value, unit,
       pos = max(pos) OVER (PARTITION BY poll_id, parameter) AS is_last
FROM {{poll_items}}
WHERE parameter IS NOT NULL
