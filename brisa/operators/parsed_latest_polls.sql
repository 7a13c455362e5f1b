-- Every row of latest_payloads with its items and the reason why it is unusable, if it is.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN body::JSON END AS doc
    FROM latest_payloads
), shaped AS (
    SELECT *,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.results'), 'NULL') IN ('ARRAY', 'NULL')
               AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.results[*]'))
               AND list_has_all(['ARRAY', 'NULL'], json_type(doc, '$.results[*].measurements'))
               AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.results[*].measurements[*]'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].measurements[*].parameter'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].measurements[*].unit'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].measurements[*].lastUpdated'))
               AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                                json_type(doc, '$.results[*].measurements[*].value'))
               AS well_formed,
           json_transform(doc -> '$.results[0].measurements',
               '[{"parameter": "VARCHAR", "value": "DOUBLE", "unit": "VARCHAR", "lastUpdated": "VARCHAR"}]')
               AS items
    FROM documents
)
SELECT poll_id, location_id, fetched_at, landed_at, attempts, status_code, items,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN well_formed IS NOT TRUE THEN 'malformed'
            WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'empty_results'
            WHEN coalesce(len(items), 0) = 0 THEN 'no_measurements' END AS reason
FROM shaped
