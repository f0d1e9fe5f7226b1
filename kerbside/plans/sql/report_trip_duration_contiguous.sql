SELECT CASE WHEN seconds <= 300 THEN '0-5 min' WHEN seconds <= 900 THEN '6-15 min'
            WHEN seconds <= 1800 THEN '16-30 min' WHEN seconds <= 3600 THEN '31-60 min'
            ELSE '60+ min' END AS duration_bucket,
       count(*) AS total_trips,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
       sum(total_amount) AS total_revenue,
       count(*) FILTER (seconds BETWEEN 301 AND 359 OR seconds BETWEEN 901 AND 959
                        OR seconds BETWEEN 1801 AND 1859) AS gap_trips
FROM facts GROUP BY ALL
