SELECT pickup_date, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare_per_trip,
       sum(tip_amount) AS total_tips,
       round(sum(trip_distance) * 100 / count(trip_distance))::BIGINT * 0.01 AS avg_trip_distance
FROM facts GROUP BY ALL
