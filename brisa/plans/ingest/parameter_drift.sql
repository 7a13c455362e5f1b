SELECT parameter, unit,
       parameter IN ('temperature', 'pressure', 'humidity', 'voc', 'um025', 'um003', 'um005',
                     'um050', 'um100', 'pm1', 'pm10', 'um010', 'pm25') AS declared,
       count(*) AS item_count,
       count(*) - count(value) AS null_values,
       count(DISTINCT location_id) AS stations,
       min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM {{poll_items}}
WHERE parameter IS NOT NULL
GROUP BY ALL
