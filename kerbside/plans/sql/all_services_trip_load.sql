WITH both_services AS (
    SELECT 'metered' AS service, vendor_id, NULL AS platform, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, trip_distance AS trip_miles,
           seconds AS trip_seconds, fare_amount AS passenger_fare, tip_amount AS tips, NULL AS driver_pay
    FROM trips
    UNION ALL
    SELECT 'ride_hail', NULL, platform, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles,
           trip_seconds, passenger_fare, tips, driver_pay
    FROM (SELECT DISTINCT * FROM ride_hail_trips)
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND trip_miles > 0 AND passenger_fare > 0 AND trip_seconds BETWEEN 1 AND 17999
)
SELECT service, vendor_id, platform, pickup_datetime, dropoff_datetime, pickup_datetime::DATE AS pickup_date,
       pulocationid, pickup.zone_name AS pickup_zone_name, pickup.district AS pickup_district,
       dolocationid, dropoff.zone_name AS dropoff_zone_name, dropoff.district AS dropoff_district,
       TRY_CAST(trip_miles::VARCHAR AS DECIMAL(10,2)) AS trip_miles, trip_seconds,
       TRY_CAST(COLUMNS('passenger_fare|tips|driver_pay')::VARCHAR AS DECIMAL(10,2))
FROM both_services
LEFT JOIN city_zones pickup ON pulocationid = pickup.location_id
LEFT JOIN city_zones dropoff ON dolocationid = dropoff.location_id
