WITH texts AS (
    SELECT DISTINCT record_id, doc, doc ->> 'location_id' AS id, doc ->> 'date' AS stamp FROM {{record_objects}}
), keyed AS (
    SELECT record_id, doc,
           CASE WHEN json_type(doc, 'location_id') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(id, '\d+')
                THEN TRY_CAST(id AS BIGINT) END AS location_id,
           CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                        || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN TRY_CAST(regexp_replace(stamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - coalesce(TRY_CAST(ltrim(regexp_extract(stamp, '[+-]\d\d:\d\d$'), '+') AS INTERVAL),
                                INTERVAL 0 HOUR)
           END AS sent_at
    FROM texts
)
SELECT record_id, location_id, date_trunc('hour', sent_at) AS date,
       TRY_CAST(doc ->> 'temperature' AS DOUBLE) AS temperature,
       TRY_CAST(doc ->> 'pressure' AS DOUBLE) AS pressure,
       TRY_CAST(doc ->> 'humidity' AS DOUBLE) AS humidity,
       TRY_CAST(doc ->> 'voc' AS DOUBLE) AS voc,
       TRY_CAST(doc ->> 'um025' AS DOUBLE) AS um025,
       TRY_CAST(doc ->> 'um003' AS DOUBLE) AS um003,
       TRY_CAST(doc ->> 'um005' AS DOUBLE) AS um005,
       TRY_CAST(doc ->> 'um050' AS DOUBLE) AS um050,
       TRY_CAST(doc ->> 'um100' AS DOUBLE) AS um100,
       TRY_CAST(doc ->> 'pm1' AS DOUBLE) AS pm1,
       TRY_CAST(doc ->> 'pm10' AS DOUBLE) AS pm10,
       TRY_CAST(doc ->> 'um010' AS DOUBLE) AS um010,
       TRY_CAST(doc ->> 'pm25' AS DOUBLE) AS pm25
FROM keyed
WHERE location_id IS NOT NULL AND sent_at IS NOT NULL
  AND list_bool_and([
        coalesce(json_type(doc, name), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            OR regexp_full_match(doc ->> name, '-?\d+(\.\d+)?')
        FOR name IN ['temperature', 'pressure', 'humidity', 'voc', 'um025', 'um003', 'um005',
                     'um050', 'um100', 'pm1', 'pm10', 'um010', 'pm25']])
