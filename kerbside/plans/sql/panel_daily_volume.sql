SELECT pickup_datetime::DATE AS pickup_date, count(*) AS total_trips
FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
