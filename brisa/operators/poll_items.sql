-- Each item of each usable poll, with its place in the list and its own time.
WITH listed AS (
    SELECT poll_id, location_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item
    FROM {{usable_polls}}
), opened AS (
    SELECT * EXCLUDE (item), item.parameter, item.value, item.unit, item.lastUpdated AS stamp FROM listed
)
SELECT *,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                    || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN TRY_CAST(regexp_replace(stamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(TRY_CAST(ltrim(regexp_extract(stamp, '[+-]\d\d:\d\d$'), '+') AS INTERVAL),
                            INTERVAL 0 HOUR)
       END AS observed_at
FROM opened
