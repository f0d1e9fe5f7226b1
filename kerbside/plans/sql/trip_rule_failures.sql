WITH tested AS (
    SELECT vendor_id, tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS timestamps,
           (trip_distance > 0) IS NOT TRUE AS distance, (fare_amount > 0) IS NOT TRUE AS fare,
           (passenger_count BETWEEN 1 AND 6) IS NOT TRUE AS passengers,
           (seconds BETWEEN 1 AND 17999) IS NOT TRUE AS duration,
           timestamps::INT + distance::INT + fare::INT + passengers::INT + duration::INT AS failures
    FROM timed WHERE scope = 'initial'
)
SELECT vendor_id, rule, count(*) AS records, count(*) FILTER (broken) AS failing,
       count(*) FILTER (broken AND failures = 1) AS only_failure
FROM (UNPIVOT tested ON timestamps, distance, fare, passengers, duration INTO NAME rule VALUE broken) GROUP BY ALL
