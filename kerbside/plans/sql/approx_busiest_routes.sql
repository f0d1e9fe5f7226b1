SELECT pulocationid AS pickup_zone, dolocationid AS dropoff_zone, count(*) AS trips_estimate
FROM metered_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2 QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
