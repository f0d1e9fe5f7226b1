WITH refunds AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, TRY_CAST(total_amount::VARCHAR AS DECIMAL(10,2)) AS total,
           EXISTS (FROM trips t
                   WHERE t.tpep_pickup_datetime = r.tpep_pickup_datetime AND t.tpep_dropoff_datetime = r.tpep_dropoff_datetime
                     AND t.vendor_id IS NOT DISTINCT FROM r.vendor_id AND t.pulocationid IS NOT DISTINCT FROM r.pulocationid
                     AND t.dolocationid IS NOT DISTINCT FROM r.dolocationid) AS matched
    FROM (SELECT DISTINCT * FROM metered_trips) r
    WHERE TRY_CAST(fare_amount::VARCHAR AS DECIMAL(10,2)) < 0
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
), entries AS (
    SELECT pickup_date, total_amount AS total, 'charge' AS kind FROM facts
    UNION ALL SELECT pickup_date, total, if(matched, 'refund', 'unmatched') FROM refunds WHERE total IS NOT NULL
)
SELECT pickup_date, coalesce(sum(total) FILTER (kind = 'charge'), 0) AS gross_revenue,
       coalesce(sum(total) FILTER (kind = 'refund'), 0) AS refunds,
       coalesce(sum(total) FILTER (kind <> 'unmatched'), 0) AS net_revenue,
       coalesce(sum(total) FILTER (kind = 'unmatched'), 0) AS unmatched_refunds
FROM entries GROUP BY ALL
