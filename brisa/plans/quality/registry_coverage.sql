SELECT location_id,
       coalesce(r.n, 0) AS registry_rows,
       coalesce(s.n, 0) AS station_rows,
       coalesce(m.n, 0) AS measurement_rows,
       coalesce(m.hours, 0) AS hours,
       m.last_date,
       CASE WHEN m.n > 0 AND s.n IS NULL THEN 'no_station_row'
            WHEN m.n IS NULL THEN 'never_measured'
            WHEN r.n IS NULL THEN 'unregistered'
            WHEN s.n > 1 THEN 'repeated_station'
            ELSE 'ok' END AS finding
FROM (SELECT location_id, count(*) AS n FROM station_registry GROUP BY ALL) r
FULL JOIN (SELECT location_id, count(*) AS n FROM locations GROUP BY ALL) s USING (location_id)
FULL JOIN (SELECT location_id, count(*) AS n, count(DISTINCT date) AS hours, max(date) AS last_date
           FROM aq_measurements GROUP BY ALL) m USING (location_id)
WHERE location_id IS NOT NULL
