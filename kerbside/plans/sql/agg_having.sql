SELECT pu_location_id AS pickup_zone, do_location_id AS dropoff_zone, count(*) AS total_trips,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
       sum(total_amount) AS total_revenue,
       round(sum(trip_distance) * 100 / count(trip_distance))::BIGINT * 0.01 AS avg_distance_miles
FROM facts WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL HAVING total_trips > 100
