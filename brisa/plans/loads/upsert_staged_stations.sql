SELECT * FROM locations ANTI JOIN locations_stg USING (location_id)
UNION ALL
SELECT * FROM locations_stg
