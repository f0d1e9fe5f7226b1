WITH arrivals AS (
    SELECT *, DATE '-infinity' AS landed_on FROM metered_trips
    UNION ALL SELECT * EXCLUDE (record_id, file_name, landed_at), landed_at::DATE FROM metered_deliveries
), entries AS (
    SELECT * EXCLUDE (landed_on), min(landed_on) AS entered_on FROM arrivals GROUP BY ALL
)
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS total_trips,
       sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(10,2))) AS total_revenue,
       nullif(max(entered_on), DATE '-infinity') AS last_changed_on
FROM entries
WHERE trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
  AND date_diff('second', date_trunc('second', tpep_pickup_datetime),
                date_trunc('second', tpep_dropoff_datetime)) BETWEEN 1 AND 17999
GROUP BY ALL
