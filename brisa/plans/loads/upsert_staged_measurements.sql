SELECT * FROM aq_measurements ANTI JOIN aq_measurements_stg USING (location_id, date)
UNION ALL
SELECT * FROM aq_measurements_stg
