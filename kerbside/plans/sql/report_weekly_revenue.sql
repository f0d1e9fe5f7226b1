SELECT pickup_date - (isodow(pickup_date) - 1)::INT AS week_start, count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
       sum(tip_amount) AS total_tips
FROM facts GROUP BY ALL
