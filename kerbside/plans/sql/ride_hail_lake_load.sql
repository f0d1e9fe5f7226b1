SELECT DISTINCT *, trip_seconds / 60 AS trip_duration_minutes, hour(pickup_datetime)::INT AS pickup_hour,
       (dayofweek(pickup_datetime) + 1)::INT AS pickup_day, pickup_datetime::DATE AS pickup_date,
       month(pickup_datetime)::INT AS pickup_month, year(pickup_datetime)::INT AS pickup_year
FROM ride_hail_trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND trip_miles > 0 AND passenger_fare > 0 AND trip_seconds BETWEEN 1 AND 17999
