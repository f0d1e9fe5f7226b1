WITH waits AS (
    SELECT district, hour(request_datetime)::INT AS request_hour,
           date_diff('second', date_trunc('second', request_datetime), date_trunc('second', pickup_datetime)) AS wait
    FROM district_rides
)
SELECT district, request_hour, count(*) AS total_trips,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait_seconds,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_wait_seconds
FROM waits WHERE wait >= 0 GROUP BY ALL
