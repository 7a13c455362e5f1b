WITH loaded AS {{load_measurements}}, declared AS (
    SELECT column_name AS parameter FROM (DESCRIBE aq_measurements) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT parameter, NULL::DOUBLE AS value, false AS is_new FROM declared
    UNION ALL
    SELECT parameter, value, false
    FROM (UNPIVOT loaded ON COLUMNS(* EXCLUDE (location_id, date)) INTO NAME parameter VALUE value)
    UNION ALL
    SELECT parameter, value, true
    FROM {{readings_long}} SEMI JOIN {{newest_hourly_polls}} USING (poll_id) ANTI JOIN declared USING (parameter)
    WHERE is_last AND regexp_full_match(parameter, '[a-z][a-z0-9_]*') AND parameter NOT IN ('location_id', 'date')
)
SELECT parameter AS column_name, is_new,
       count(value) AS filled,
       (SELECT count(*) FROM loaded) - count(value) AS missing,
       min(value) AS min_value,
       max(value) AS max_value
FROM cells
GROUP BY parameter, is_new
