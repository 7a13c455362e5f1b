-- Every row of location_payloads with its first result and the reason why it is unusable, if it is.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN body::JSON END AS doc
    FROM location_payloads
), shaped AS (
    SELECT *,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.results'), 'NULL') IN ('ARRAY', 'NULL')
               AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.results[*]'))
               AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.results[*].id'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].name'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].country'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].city'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].sensorType'))
               AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.results[*].lastUpdated'))
               AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.results[*].coordinates'))
               AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                                json_type(doc, '$.results[*].coordinates.longitude'))
               AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                                json_type(doc, '$.results[*].coordinates.latitude'))
               AND len(list_filter(doc ->> '$.results[*].id',
                                   lambda id: id IS NOT NULL AND TRY_CAST(id AS BIGINT) IS NULL)) = 0
               AS well_formed,
           TRY_CAST(doc ->> '$.results[0].id' AS BIGINT) AS id,
           doc ->> '$.results[0].name' AS name,
           doc ->> '$.results[0].country' AS country,
           doc ->> '$.results[0].city' AS city,
           doc ->> '$.results[0].sensorType' AS sensor_type,
           TRY_CAST(doc ->> '$.results[0].coordinates.longitude' AS DOUBLE) AS longitude,
           TRY_CAST(doc ->> '$.results[0].coordinates.latitude' AS DOUBLE) AS latitude,
           doc ->> '$.results[0].lastUpdated' AS stamp
    FROM documents
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                        || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN TRY_CAST(regexp_replace(stamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - coalesce(TRY_CAST(ltrim(regexp_extract(stamp, '[+-]\d\d:\d\d$'), '+') AS INTERVAL),
                                INTERVAL 0 HOUR)
           END AS last_updated
    FROM shaped
)
SELECT * EXCLUDE (body, doc, well_formed, stamp),
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN well_formed IS NOT TRUE THEN 'malformed'
            WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'empty_results'
            WHEN id IS NULL THEN 'null_key'
            WHEN greatest(length(name), length(country), length(city), length(sensor_type)) > 100
                 OR (stamp IS NOT NULL AND last_updated IS NULL) THEN 'invalid_value' END AS reason
FROM timed
