WITH objects AS {{record_objects}}, entries AS (
    SELECT unnest(map_entries(json_transform(doc, '"MAP(VARCHAR, JSON)"'))) AS entry FROM objects
), typed AS (
    SELECT entry.key AS column_name, nullif(json_type(entry.value), 'NULL') AS kind,
           TRY_CAST(entry.value AS BIGINT) IS NOT NULL AS fits
    FROM entries
)
SELECT column_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND fits) FILTER (kind IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(kind) AS filled,
       (SELECT count(*) FROM objects) - count(kind) AS missing
FROM typed
GROUP BY column_name
