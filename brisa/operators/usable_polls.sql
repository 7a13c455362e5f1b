-- Each usable poll of latest readings, once, with the last value of every declared parameter.
SELECT poll_id, location_id, fetched_at, landed_at, items,
       location_id IN (SELECT location_id FROM station_registry) AS registered,
       list_filter(items, lambda item: item.parameter = 'temperature')[-1].value AS temperature,
       list_filter(items, lambda item: item.parameter = 'pressure')[-1].value AS pressure,
       list_filter(items, lambda item: item.parameter = 'humidity')[-1].value AS humidity,
       list_filter(items, lambda item: item.parameter = 'voc')[-1].value AS voc,
       list_filter(items, lambda item: item.parameter = 'um025')[-1].value AS um025,
       list_filter(items, lambda item: item.parameter = 'um003')[-1].value AS um003,
       list_filter(items, lambda item: item.parameter = 'um005')[-1].value AS um005,
       list_filter(items, lambda item: item.parameter = 'um050')[-1].value AS um050,
       list_filter(items, lambda item: item.parameter = 'um100')[-1].value AS um100,
       list_filter(items, lambda item: item.parameter = 'pm1')[-1].value AS pm1,
       list_filter(items, lambda item: item.parameter = 'pm10')[-1].value AS pm10,
       list_filter(items, lambda item: item.parameter = 'um010')[-1].value AS um010,
       list_filter(items, lambda item: item.parameter = 'pm25')[-1].value AS pm25
FROM {{parsed_latest_polls}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
