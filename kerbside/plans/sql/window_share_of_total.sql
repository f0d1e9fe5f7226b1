SELECT passenger_count, count(*) AS total_trips,
       round(10000 * count(*) / (SELECT count(*) FROM facts))::BIGINT * 0.01 AS percentage_share
FROM facts GROUP BY passenger_count
