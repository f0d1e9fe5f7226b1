SELECT payment_type_desc, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
       round(10000 * count(*) / (SELECT count(*) FROM facts))::BIGINT * 0.01 AS percentage_share,
       row_number() OVER (ORDER BY count(*) DESC, payment_type_desc)::INT AS sort_position
FROM facts GROUP BY payment_type_desc
