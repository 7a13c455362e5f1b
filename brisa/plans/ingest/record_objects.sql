-- The records whose body is one complete, standard JSON object.
WITH documents AS (
    SELECT record_id,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN body::JSON END AS doc
    FROM measurement_records
)
SELECT * FROM documents WHERE json_type(doc) = 'OBJECT'
