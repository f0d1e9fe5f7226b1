SELECT CASE WHEN trip_seconds < 600 THEN 'Under 10min' WHEN trip_seconds < 1200 THEN '10-20min'
            WHEN trip_seconds <= 1800 THEN '20-30min' ELSE 'Over 30min' END AS duration_bucket,
       count(*) AS total_trips, round(10000 * count(*) / sum(count(*)) OVER ())::BIGINT * 0.01 AS percentage_share
FROM ride_hail_trips WHERE trip_seconds > 0 GROUP BY 1
