WITH sides AS (
    SELECT location_id, date, is_staged,
           [temperature, pressure, humidity, voc, um025, um003, um005, um050, um100, pm1, pm10, um010, pm25] AS cells
    FROM (SELECT *, true AS is_staged FROM aq_measurements_stg UNION ALL SELECT *, false FROM aq_measurements)
), keys AS (
    SELECT location_id, date,
           list(cells ORDER BY cells) FILTER (is_staged) AS staged,
           coalesce(list(cells ORDER BY cells) FILTER (NOT is_staged), []) AS stored
    FROM sides
    GROUP BY ALL
)
SELECT location_id, date,
       CASE WHEN len(stored) = 0 THEN 'insert'
            WHEN staged IS NOT DISTINCT FROM stored THEN 'unchanged'
            ELSE 'replace' END AS action,
       len(staged) AS staged_rows,
       len(stored) AS stored_rows,
       len(list_filter(range(1, 14), lambda i: list_count([cells[i] FOR cells IN stored]) > 0
                                           AND list_count([cells[i] FOR cells IN staged]) = 0))::INTEGER
           AS lost_parameters
FROM keys
WHERE staged IS NOT NULL
