SELECT trip_duration_minutes, count(*) AS total_trips,
       CASE WHEN seconds <= 300 THEN '0-5 min' WHEN seconds BETWEEN 360 AND 900 THEN '6-15 min'
            WHEN seconds BETWEEN 960 AND 1800 THEN '16-30 min' WHEN seconds BETWEEN 1860 AND 3600 THEN '31-60 min'
            ELSE '60+ min' END AS duration_bucket,
       CASE WHEN seconds <= 300 THEN '0-5 min' WHEN seconds <= 900 THEN '6-15 min'
            WHEN seconds <= 1800 THEN '16-30 min' WHEN seconds <= 3600 THEN '31-60 min'
            ELSE '60+ min' END AS contiguous_bucket
FROM facts GROUP BY ALL
