WITH chosen AS (FROM priced_rides WHERE pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31')
SELECT 'driver_pay_vs_cut' AS panel, pickup_date::VARCHAR AS label, count(*) AS total_trips,
       round(sum(pay) * 100 / count(*))::BIGINT * 0.01 AS avg_driver_pay,
       round(sum(fare - pay) * 100 / count(*))::BIGINT * 0.01 AS avg_platform_cut
    FROM chosen WHERE fare IS NOT NULL AND pay IS NOT NULL GROUP BY 2
UNION ALL SELECT 'hourly_demand', strftime(pickup_datetime, '%H'), count(*), NULL, NULL FROM chosen GROUP BY 2
UNION ALL SELECT 'daily_volume', pickup_date::VARCHAR, count(*), NULL, NULL FROM chosen GROUP BY 2
UNION ALL SELECT 'shared_vs_solo', if(shared_flag = 'Y', 'Shared', 'Solo'), count(*), NULL, NULL FROM chosen GROUP BY 2
UNION ALL SELECT 'duration_breakdown',
    CASE WHEN trip_seconds < 600 THEN 'Under 10min' WHEN trip_seconds < 1200 THEN '10-20min'
         WHEN trip_seconds <= 1800 THEN '20-30min' ELSE 'Over 30min' END, count(*), NULL, NULL
    FROM chosen WHERE trip_seconds > 0 GROUP BY 2
