WITH hourly AS (
    SELECT location_id, parameter, date, max(value) AS value
    FROM {{measurement_cells}}
    WHERE parameter IN ('pm10', 'pm25', 'pm1') AND value >= 0
    GROUP BY ALL
), middles AS (
    SELECT location_id, parameter, list_sort(list(value))[(count(*) + 1) // 2] AS median_value
    FROM hourly
    GROUP BY ALL
    HAVING count(*) >= 24
), spreads AS (
    SELECT location_id, parameter, median_value,
           list_sort(list(abs(value - median_value)))[(count(*) + 1) // 2] AS deviation
    FROM hourly JOIN middles USING (location_id, parameter)
    GROUP BY ALL
)
SELECT *, (value - median_value) / deviation AS score
FROM hourly JOIN spreads USING (location_id, parameter)
WHERE deviation > 0 AND abs(score) > 10
