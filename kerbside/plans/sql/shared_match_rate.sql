SELECT platform, hour(pickup_datetime)::INT AS pickup_hour, count(*) AS total_trips,
       count(*) FILTER (shared_request_flag = 'Y') AS requested_trips,
       count(*) FILTER (shared_request_flag = 'Y' AND shared_flag = 'Y') AS matched_trips,
       matched_trips / nullif(requested_trips, 0) AS match_rate
FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
