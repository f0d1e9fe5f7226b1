WITH pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, 0 AS hailed FROM trips
    UNION ALL
    SELECT pulocationid, pickup_datetime, 1 FROM (SELECT DISTINCT * FROM ride_hail_trips)
)
SELECT pulocationid AS pickup_zone, date_trunc('month', pickup)::DATE AS month_start,
       sum(1 - hailed)::BIGINT AS metered_count, sum(hailed)::BIGINT AS ride_hail_count, avg(hailed) AS ride_hail_share
FROM pickups WHERE pulocationid IS NOT NULL AND pickup IS NOT NULL GROUP BY ALL
