WITH steps AS (
    SELECT location_id, lag(date) OVER (PARTITION BY location_id ORDER BY date) AS last_seen,
           date AS resumed_at, date_diff('hour', last_seen, date) AS gap_hours
    FROM (SELECT DISTINCT location_id, date FROM aq_measurements)
), usual AS (
    SELECT location_id, gap_hours AS usual_step
    FROM steps
    WHERE gap_hours IS NOT NULL
    GROUP BY location_id, gap_hours
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, gap_hours) = 1
)
SELECT * FROM steps JOIN usual USING (location_id) WHERE gap_hours > usual_step
