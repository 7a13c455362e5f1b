WITH pairs AS (
    SELECT location_id, first(other_id ORDER BY km, other_id) AS anchor_id
    FROM {{station_distances}}
    WHERE sensor_type = 'low-cost sensor' AND other_type = 'reference grade'
    GROUP BY ALL
), hourly AS (
    SELECT location_id, date,
           avg(pm25) FILTER (pm25 >= 0) AS p, avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS h
    FROM aq_measurements
    GROUP BY ALL
), shared AS (
    SELECT pairs.*, own.p, own.h, anchor.p AS t
    FROM pairs
    JOIN hourly own ON own.location_id = pairs.location_id
    JOIN hourly anchor ON anchor.location_id = pairs.anchor_id AND anchor.date = own.date
    WHERE own.p + own.h + anchor.p IS NOT NULL
), moments AS (
    SELECT location_id, avg(p) AS mean_p, avg(h) AS mean_h, avg(t) AS mean_t,
           var_pop(p) AS pp, var_pop(h) AS hh, covar_pop(p, h) AS ph, covar_pop(p, t) AS pt, covar_pop(h, t) AS ht
    FROM shared
    GROUP BY ALL
), fits AS (
    SELECT location_id,
           CASE WHEN least(pp, hh) > 1e-20 AND pp * hh - ph * ph > 1e-12 * pp * hh THEN pp * hh - ph * ph END AS det,
           (pt * hh - ht * ph) / det AS pm25_weight,
           (ht * pp - pt * ph) / det AS humidity_weight,
           mean_t - pm25_weight * mean_p - humidity_weight * mean_h AS intercept
    FROM moments
)
SELECT location_id, anchor_id, count(*) AS hours, intercept, pm25_weight, humidity_weight,
       sqrt(avg((t - intercept - pm25_weight * p - humidity_weight * h) ^ 2)) AS rmse
FROM shared JOIN fits USING (location_id)
GROUP BY ALL
HAVING count(*) >= 48
