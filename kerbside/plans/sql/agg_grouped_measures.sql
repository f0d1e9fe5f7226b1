SELECT vendor_id, rate_code_id, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
       round(sum(trip_distance) * 100 / count(trip_distance))::BIGINT * 0.01 AS avg_distance
FROM facts GROUP BY ALL
