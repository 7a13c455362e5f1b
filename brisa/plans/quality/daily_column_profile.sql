SELECT date::DATE AS day, parameter,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT location_id) FILTER (value IS NOT NULL) AS stations,
       min(value) AS min_value,
       list_sort(list(value), 'ASC', 'NULLS LAST')[(count(value) + 1) // 2] AS median_value,
       max(value) AS max_value
FROM {{measurement_cells}}
GROUP BY ALL
