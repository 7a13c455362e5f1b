WITH lines AS (SELECT * FROM {{report_lines}} WHERE day = DATE '2024-01-15')
SELECT 1::BIGINT AS line_no,
       '<html><body><table border="1">'
       || '<tr><th>Country</th><th>Humidity</th><th>PM10</th><th>PM25</th><th>PM1</th></tr>' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY location_id, date, line), line FROM lines
UNION ALL
SELECT 2 + count(*), '</table></body></html>' FROM lines
