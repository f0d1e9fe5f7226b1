WITH everything AS (
    SELECT DISTINCT * EXCLUDE (file_name) FROM metered_deliveries UNION ALL BY NAME FROM metered_trips
), judged AS (
    SELECT record_id, tpep_pickup_datetime,
           row_number() OVER (
               PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
               ORDER BY landed_at NULLS FIRST, record_id) > 1 AS known,
           row_number() OVER (
               PARTITION BY row(*COLUMNS(* EXCLUDE (record_id, landed_at)))
               ORDER BY landed_at NULLS FIRST, record_id) > 1 AS seen,
           (trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
            AND date_diff('second', date_trunc('second', tpep_pickup_datetime),
                          date_trunc('second', tpep_dropoff_datetime)) BETWEEN 1 AND 17999) IS TRUE AS valid
    FROM everything
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, count(*) FILTER (NOT known AND valid) AS new_trips,
       count(*) FILTER (seen) AS resent, count(*) FILTER (known AND NOT seen AND valid) AS corrections,
       count(*) FILTER (known AND NOT seen AND NOT valid) AS voided, count(*) FILTER (NOT known AND NOT valid) AS invalid
FROM judged WHERE record_id IS NOT NULL GROUP BY ALL
