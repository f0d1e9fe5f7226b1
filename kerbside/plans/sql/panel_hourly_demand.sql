SELECT hour(pickup_datetime)::INT AS pickup_hour, count(*) AS total_trips
FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
