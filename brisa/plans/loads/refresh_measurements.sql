WITH newest AS {{newest_station_polls}}, names AS (
    SELECT list(DISTINCT parameter) AS parameters
    FROM (SELECT unnest([item.parameter FOR item IN items]) AS parameter FROM newest)
    WHERE regexp_full_match(parameter, '[a-z][a-z0-9_]*') AND parameter NOT IN ('location_id', 'date')
), cells AS (
    SELECT location_id, date, items, unnest((SELECT parameters FROM names)) AS name FROM newest
)
SELECT location_id, date, name AS parameter,
       list_filter(items, lambda item: item.parameter = name)[-1].value AS value
FROM cells
