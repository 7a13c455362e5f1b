SELECT * FROM aq_measurements UNION ALL BY NAME SELECT * FROM aq_measurements_stg
