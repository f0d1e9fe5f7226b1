WITH older AS (
    SELECT tpep_pickup_datetime AS pickup, TRY_CAST(total_amount::VARCHAR AS DECIMAL(10,2)) AS total_amount,
           CASE WHEN regexp_full_match(payment_type, ' *[+-]?[0-9]+ *') THEN TRY_CAST(payment_type AS INT) END AS code
    FROM (SELECT DISTINCT * FROM metered_archive)
    WHERE trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
      AND date_diff('second', date_trunc('second', tpep_pickup_datetime),
                    date_trunc('second', tpep_dropoff_datetime)) BETWEEN 1 AND 17999
)
SELECT year(pickup)::INT AS pickup_year, month(pickup)::INT AS pickup_month,
       coalesce(MAP {1: 'Credit Card', 2: 'Cash', 3: 'No Charge', 4: 'Dispute'}[code], 'Unknown') AS payment_type_desc,
       count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM (FROM older UNION ALL SELECT tpep_pickup_datetime, total_amount, payment_type FROM facts)
GROUP BY ALL
