WITH checked AS (
    SELECT *, trip_seconds::HUGEINT
              - date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS excess
    FROM priced_rides
)
SELECT platform, pickup_date, count(*) AS checked_trips, count(*) FILTER (excess > 60) AS overstated_trips,
       count(*) FILTER (excess < -60) AS understated_trips
FROM checked WHERE excess IS NOT NULL GROUP BY ALL
