WITH described AS (
    SELECT *, struct_pack(name, country, city, sensor_type, longitude, latitude) AS description
    FROM {{station_descriptions}}
), changes AS (
    SELECT *, description IS DISTINCT FROM lag(description) OVER (PARTITION BY id ORDER BY fetched_at) AS changed
    FROM described
), numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY id ORDER BY fetched_at))::INTEGER AS version_no
    FROM changes
), versions AS (
    SELECT id AS location_id, version_no, name, country, city, sensor_type, longitude, latitude,
           min(fetched_at) AS valid_from, count(*) AS polls
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (polls), lead(valid_from) OVER (PARTITION BY location_id ORDER BY version_no) AS valid_to, polls
FROM versions
