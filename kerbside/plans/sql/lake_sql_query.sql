SELECT pickup_date, platform, count(*) AS total_trips, sum(fare) AS total_fare,
       round(sum(miles) * 100 / count(miles))::BIGINT * 0.01 AS avg_miles
FROM priced_rides WHERE pickup_date BETWEEN DATE '2024-12-20' AND DATE '2025-01-05' GROUP BY ALL
