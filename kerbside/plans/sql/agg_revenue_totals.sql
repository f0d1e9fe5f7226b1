SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare, sum(trip_distance) AS total_miles
FROM facts
