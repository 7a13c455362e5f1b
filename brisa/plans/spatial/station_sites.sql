WITH RECURSIVE links AS MATERIALIZED (
    SELECT location_id, other_id FROM {{station_distances}} WHERE km <= 1
), reached AS (
    SELECT location_id, other_id FROM links
    UNION
    SELECT r.location_id, l.other_id FROM reached r JOIN links l ON l.location_id = r.other_id
), sited AS (
    SELECT location_id, min(other_id) AS site_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY site_id) AS site_size FROM sited
