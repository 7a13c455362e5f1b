SELECT p.poll_id, p.location_id, p.fetched_at, p.pm25,
       d.fetched_at AS described_at, d.country, d.city, d.longitude, d.latitude
FROM {{usable_polls}} p
ASOF LEFT JOIN {{station_descriptions}} d ON d.id = p.location_id AND d.fetched_at <= p.fetched_at
