SELECT CASE WHEN shared_flag = 'Y' THEN 'Shared' ELSE 'Solo' END AS ride_type, count(*) AS total_trips,
       round(10000 * count(*) / sum(count(*)) OVER ())::BIGINT * 0.01 AS percentage_share
FROM ride_hail_trips GROUP BY 1
