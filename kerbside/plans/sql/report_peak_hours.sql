SELECT pickup_hour, count(*) AS total_trips,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
       round(sum(trip_distance) * 100 / count(trip_distance))::BIGINT * 0.01 AS avg_distance,
       round(sum(trip_duration_minutes) * 100 / count(*))::BIGINT * 0.01 AS avg_duration_minutes,
       sum(total_amount) AS total_revenue
FROM facts GROUP BY ALL
