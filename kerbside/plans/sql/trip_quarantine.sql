WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY metered_trips) AS copy FROM metered_trips
)
SELECT * EXCLUDE (copy),
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
            WHEN (trip_distance > 0) IS NOT TRUE THEN 'bad_distance'
            WHEN (fare_amount > 0) IS NOT TRUE THEN 'bad_fare'
            WHEN (passenger_count BETWEEN 1 AND 6) IS NOT TRUE THEN 'bad_passengers'
            WHEN copy > 1 THEN 'repeat'
            WHEN date_diff('second', date_trunc('second', tpep_pickup_datetime),
                           date_trunc('second', tpep_dropoff_datetime)) NOT BETWEEN 1 AND 17999 THEN 'bad_duration'
       END AS reason
FROM numbered WHERE reason IS NOT NULL
