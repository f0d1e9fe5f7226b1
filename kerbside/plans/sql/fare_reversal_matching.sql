WITH entries AS (
    SELECT *, TRY_CAST(fare_amount::VARCHAR AS DECIMAL(10,2)) AS fare, TRY_CAST(total_amount::VARCHAR AS DECIMAL(10,2)) AS total
    FROM (SELECT DISTINCT * FROM metered_trips)
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
)
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       count(*) FILTER (fare > 0) AS charges, count(*) FILTER (fare < 0) AS reversals,
       coalesce(sum(total) FILTER (fare > 0), 0) AS charged_total,
       coalesce(sum(total) FILTER (fare < 0), 0) AS reversed_total,
       coalesce(sum(total) FILTER (fare <> 0), 0) AS net_total
FROM entries GROUP BY ALL HAVING reversals > 0
