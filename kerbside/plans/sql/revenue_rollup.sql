SELECT (3 - grouping(pickup_year) - grouping(pickup_month) - grouping(payment_type_desc))::INT AS detail,
       pickup_year, pickup_month, payment_type_desc, count(*) AS total_trips,
       sum(total_amount) AS total_revenue, sum(tip_amount) AS total_tips
FROM facts GROUP BY ROLLUP (pickup_year, pickup_month, payment_type_desc) HAVING count(*) > 0
