-- The directory of the sharded tables after both upserts, without the shard, which a hash decides.
SELECT location_id, count(*) FILTER (describes) AS station_rows, count(*) FILTER (NOT describes) AS measurement_rows,
       min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT location_id, true AS describes FROM {{upsert_staged_stations}}
    UNION ALL BY NAME
    SELECT location_id, false AS describes, date FROM {{upsert_staged_measurements}}
)
WHERE location_id IS NOT NULL
GROUP BY location_id
