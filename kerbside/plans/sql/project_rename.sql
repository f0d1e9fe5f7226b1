SELECT pulocationid AS pickup_zone, dolocationid AS dropoff_zone, total_amount
FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
