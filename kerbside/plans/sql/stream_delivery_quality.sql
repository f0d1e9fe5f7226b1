SELECT file_name, count(DISTINCT record_id) AS records, count(*) - records AS redelivered_rows,
       count(DISTINCT record_id) FILTER (
           (trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
            AND date_diff('second', date_trunc('second', tpep_pickup_datetime),
                          date_trunc('second', tpep_dropoff_datetime)) BETWEEN 1 AND 17999) IS NOT TRUE) AS invalid_records,
       count(DISTINCT record_id) FILTER (landed_at > tpep_dropoff_datetime + INTERVAL 48 HOUR) AS late_records,
       2 * invalid_records > records AS alert
FROM metered_deliveries GROUP BY file_name
