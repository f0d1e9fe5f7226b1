SELECT pickup_date, pickup_hour, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM facts WHERE pickup_date BETWEEN DATE '2024-12-27' AND DATE '2025-01-03' AND pickup_hour BETWEEN 16 AND 19
GROUP BY ALL
