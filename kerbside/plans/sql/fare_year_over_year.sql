WITH pooled AS (
    SELECT tpep_pickup_datetime AS pickup, total_amount FROM facts
    UNION ALL
    SELECT tpep_pickup_datetime, TRY_CAST(total_amount::VARCHAR AS DECIMAL(10,2))
    FROM (SELECT DISTINCT * FROM metered_archive)
    WHERE trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
      AND date_diff('second', date_trunc('second', tpep_pickup_datetime),
                    date_trunc('second', tpep_dropoff_datetime)) BETWEEN 1 AND 17999
), months AS (
    SELECT year(pickup)::INT AS pickup_year, month(pickup)::INT AS pickup_month, count(*) AS total_trips,
           round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare
    FROM pooled GROUP BY ALL
)
SELECT m.*, p.avg_fare AS prior_avg_fare, m.avg_fare - p.avg_fare AS fare_change
FROM months m LEFT JOIN months p ON p.pickup_year = m.pickup_year - 1 AND p.pickup_month = m.pickup_month
