WITH ends AS (
    SELECT 'metered_trips' AS source_table, 'pickup' AS trip_end, pulocationid AS location_id FROM metered_trips
    UNION ALL SELECT 'metered_trips', 'dropoff', dolocationid FROM metered_trips
    UNION ALL SELECT 'ride_hail_trips', 'pickup', pulocationid FROM ride_hail_trips
    UNION ALL SELECT 'ride_hail_trips', 'dropoff', dolocationid FROM ride_hail_trips
)
SELECT *, count(*) AS row_count FROM ends
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM city_zones) GROUP BY ALL
