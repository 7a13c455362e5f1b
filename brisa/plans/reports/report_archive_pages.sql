WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY day, country ORDER BY location_id, date, line) AS line_no
    FROM {{report_lines}}
)
SELECT day, country, ((line_no - 1) // 1000 + 1)::INTEGER AS page, count(*) AS row_count,
       '<html><body><table border="1">'
       || '<tr><th>Country</th><th>Humidity</th><th>PM10</th><th>PM25</th><th>PM1</th></tr>'
       || string_agg(line, '' ORDER BY line_no) || '</table></body></html>' AS html
FROM numbered
GROUP BY ALL
