WITH RECURSIVE links AS MATERIALIZED (
    SELECT location_id, other_id FROM {{station_distances}} WHERE km <= 3
), reached (location_id, hops, anchor_id) USING KEY (location_id) AS (
    SELECT location_id, 0, location_id FROM {{placed_stations}} WHERE sensor_type = 'reference grade'
    UNION ALL
    SELECT l.other_id, min(r.hops) + 1, min(r.anchor_id)
    FROM reached r JOIN links l USING (location_id)
    WHERE l.other_id NOT IN (SELECT location_id FROM recurring.reached)
    GROUP BY l.other_id
)
SELECT location_id, hops, anchor_id FROM {{placed_stations}} LEFT JOIN reached USING (location_id)
