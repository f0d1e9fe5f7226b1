WITH latest AS (
    SELECT * EXCLUDE (record_id, file_name, landed_at), record_id FROM metered_deliveries
    QUALIFY row_number() OVER (PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
                               ORDER BY landed_at DESC, record_id DESC) = 1
), merged AS (
    FROM latest
    UNION ALL
    SELECT DISTINCT *, NULL FROM metered_trips t
    WHERE NOT EXISTS (
        FROM latest d
        WHERE d.tpep_pickup_datetime = t.tpep_pickup_datetime AND d.tpep_dropoff_datetime = t.tpep_dropoff_datetime
          AND d.vendor_id IS NOT DISTINCT FROM t.vendor_id AND d.pulocationid IS NOT DISTINCT FROM t.pulocationid
          AND d.dolocationid IS NOT DISTINCT FROM t.dolocationid)
)
FROM merged
WHERE trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
  AND date_diff('second', date_trunc('second', tpep_pickup_datetime),
                date_trunc('second', tpep_dropoff_datetime)) BETWEEN 1 AND 17999
