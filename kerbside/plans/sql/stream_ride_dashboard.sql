SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS total_trips,
       count(*) FILTER (shared_flag = 'Y') AS shared_trips, count(fare - pay) AS priced_trips,
       coalesce(sum(pay) FILTER (fare IS NOT NULL), 0) AS total_driver_pay, coalesce(sum(fare - pay), 0) AS total_platform_cut
FROM priced_rides WHERE pickup_datetime IS NOT NULL GROUP BY ALL
