-- Each labelled reading as a table row. DuckDB prints the shortest digits, at times with an exponent.
SELECT day, country, location_id, date,
       '<tr><td>'
       || coalesce(replace(replace(replace(replace(replace(country,
              '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(10), '&#10;'), chr(13), '&#13;'), 'None')
       || '</td><td>'
       || array_to_string([
              CASE WHEN text IS NULL THEN 'None'
                   WHEN text LIKE '%e-%' THEN
                       regexp_extract(text, '^-?') || '0.' || repeat('0', split_part(text, 'e-', 2)::INTEGER - 1)
                       || regexp_replace(split_part(text, 'e', 1), '[-.]', '', 'g')
                   WHEN text LIKE '%e+%' THEN
                       regexp_extract(text, '^-?')
                       || rpad(regexp_replace(split_part(text, 'e', 1), '[-.]', '', 'g'),
                               split_part(text, 'e+', 2)::INTEGER + 1, '0') || '.0'
                   ELSE text END
              FOR text IN [humidity, pm10, pm25, pm1]::VARCHAR[]], '</td><td>')
       || '</td></tr>' AS line
FROM {{labelled_readings}}
