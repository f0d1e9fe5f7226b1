WITH placed AS (
    SELECT *, CASE WHEN seconds <= 300 THEN 1 WHEN seconds BETWEEN 360 AND 900 THEN 2
                   WHEN seconds BETWEEN 960 AND 1800 THEN 3 WHEN seconds BETWEEN 1860 AND 3600 THEN 4
                   ELSE 5 END AS sort_position
    FROM facts
)
SELECT ['0-5 min', '6-15 min', '16-30 min', '31-60 min', '60+ min'][sort_position] AS duration_bucket,
       count(*) AS total_trips,
       round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare,
       round(sum(trip_distance) * 100 / count(trip_distance))::BIGINT * 0.01 AS avg_distance,
       sum(total_amount) AS total_revenue, sort_position
FROM placed GROUP BY ALL
