WITH routes AS (
    SELECT pu_location_id AS pickup_zone, do_location_id AS dropoff_zone, count(*) AS total_trips,
           round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
           sum(total_amount) AS total_revenue,
           round(sum(trip_distance) * 100 / count(trip_distance))::BIGINT * 0.01 AS avg_distance_miles
    FROM facts GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, pickup_zone, dropoff_zone)::INT AS sort_position
FROM routes
WHERE total_trips > 100 AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
QUALIFY sort_position <= 50
